"""Model fitting, scoring, evaluation and inspection on MLlib pipelines.

Feature handling is the same for every model so that training, evaluation and scoring rows are built by
one rule: numeric and boolean inputs become doubles with NULLs replaced by the training mean; strings
become categories (one-hot, in alphabetical order), where NULL and values unseen in training add nothing. Strings
with no bound on their values, such as the site a visitor came from, are hashed to a fixed number of places instead,
so that no list of them is ever gathered.
Fitting runs distributed in MLlib (gradients and normal equations are summed on executors); only the fitted
coefficients and centres, which are model-sized, reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.columns import grade_auc, seeded_fraction

LABEL = "_label"
FEATURES = "_features"
PROB = "_prob"
#: Places that hashed inputs share.
HASHED_PLACES = 4096


@dataclass
class FeatureSpec:
    """Which input columns are numeric, which are categories and which are hashed, in model order."""

    numeric: list[str]
    categorical: list[str]
    hashed: list[str] = field(default_factory=list)

    @property
    def inputs(self) -> list[str]:
        return self.categorical + self.numeric + self.hashed


def infer_features(df: DataFrame, label: str | None, exclude: tuple[str, ...] = ()) -> FeatureSpec:
    """Every column except the label and ``exclude`` is a feature; strings are categories."""
    numeric, categorical = [], []
    for field in df.schema.fields:
        if field.name == label or field.name in exclude:
            continue
        if isinstance(field.dataType, T.StringType):
            categorical.append(field.name)
        else:
            numeric.append(field.name)
    return FeatureSpec(numeric, categorical)


def _prepare(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Numeric and boolean inputs as doubles under private names; the original columns stay untouched."""
    return df.withColumns({f"_num_{c}": F.col(c).cast("double") for c in spec.numeric})


def _feature_stages(spec: FeatureSpec) -> list:
    stages = []
    vector_inputs = []
    if spec.categorical:
        # one indexer and one encoder for all categorical inputs: a single pass over the training rows
        cats = spec.categorical
        stages.append(StringIndexer(inputCols=cats, outputCols=[f"_idx_{c}" for c in cats], handleInvalid="keep",
                                    stringOrderType="alphabetAsc"))
        stages.append(OneHotEncoder(inputCols=[f"_idx_{c}" for c in cats], outputCols=[f"_vec_{c}" for c in cats],
                                    dropLast=True, handleInvalid="keep"))
        vector_inputs += [f"_vec_{c}" for c in cats]
    if spec.numeric:
        stages.append(Imputer(inputCols=[f"_num_{c}" for c in spec.numeric],
                              outputCols=[f"_imp_{c}" for c in spec.numeric], strategy="mean"))
        vector_inputs += [f"_imp_{c}" for c in spec.numeric]
    if spec.hashed:
        stages.append(FeatureHasher(inputCols=spec.hashed, outputCol="_vec_hashed", numFeatures=HASHED_PLACES))
        vector_inputs.append("_vec_hashed")
    stages.append(VectorAssembler(inputCols=vector_inputs, outputCol=FEATURES, handleInvalid="keep"))
    return stages


def binary_label(label: str, positive) -> Column:
    """1.0 for the positive class, 0.0 otherwise, NULL when the label is NULL."""
    return F.when(F.col(label).isNull(), F.lit(None).cast("double")).otherwise(
        (F.col(label) == F.lit(positive)).cast("double"))


def fit_classifier(df: DataFrame, label: str, positive=1, spec: FeatureSpec | None = None,
                   reg: float = 1e-4, max_iter: int = 30) -> PipelineModel:
    """Binary logistic regression of ``label == positive`` on the feature spec (rows without label dropped)."""
    spec = spec or infer_features(df, label)
    train = _prepare(df, spec).withColumn(LABEL, binary_label(label, positive)).filter(F.col(LABEL).isNotNull())
    lr = LogisticRegression(featuresCol=FEATURES, labelCol=LABEL, probabilityCol="_probability",
                            rawPredictionCol="_raw", predictionCol="_pred", regParam=reg, maxIter=max_iter,
                            family="binomial")
    return _fit_persisted(Pipeline(stages=_feature_stages(spec) + [lr]), train, spec)


def _fit_persisted(pipeline: Pipeline, train: DataFrame, spec: FeatureSpec) -> PipelineModel:
    """Fit with the training rows persisted: the feature stages and the solver each pass over them, and
    without persistence every pass would recompute the upstream joins and aggregations."""
    cols = [c for c in train.columns if c in set(spec.inputs) or c.startswith("_num_") or c == LABEL]
    rows = train.select(*cols).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return pipeline.fit(rows)
    finally:
        rows.unpersist()


def fit_regressor(df: DataFrame, label: str, spec: FeatureSpec | None = None, reg: float = 1e-6) -> PipelineModel:
    """Linear regression of ``label`` on the feature spec, solved from the normal equations.

    A tiny ridge penalty keeps the equations solvable when one-hot categories and the intercept are collinear.
    """
    spec = spec or infer_features(df, label)
    train = _prepare(df, spec).withColumn(LABEL, F.col(label).cast("double")).filter(F.col(LABEL).isNotNull())
    lr = LinearRegression(featuresCol=FEATURES, labelCol=LABEL, predictionCol="_pred", regParam=reg,
                          solver="normal")
    return _fit_persisted(Pipeline(stages=_feature_stages(spec) + [lr]), train, spec)


def model_spec(model: PipelineModel) -> FeatureSpec:
    """Recover the feature spec from a fitted (or reloaded) pipeline."""
    categorical = [c for s in model.stages if s.__class__.__name__ == "StringIndexerModel" for c in s.getInputCols()]
    numeric = []
    for s in model.stages:
        if s.__class__.__name__ == "ImputerModel":
            numeric = [c[len("_num_"):] for c in s.getInputCols()]
    hashed = [c for s in model.stages if isinstance(s, FeatureHasher) for c in s.getInputCols()]
    return FeatureSpec(numeric, categorical, hashed)


def _clean(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(("_idx_", "_vec_", "_imp_", "_num_"))],
                   FEATURES, "_probability", "_raw")


def predict_proba(model: PipelineModel, df: DataFrame, out: str = PROB) -> DataFrame:
    """Add ``out``, the probability of the positive class; all input columns are kept."""
    scored = model.transform(_prepare(df, model_spec(model)))
    return _clean(scored.withColumn(out, vector_to_array("_probability")[1])).drop("_pred")


def predict_value(model: PipelineModel, df: DataFrame, out: str = "prediction") -> DataFrame:
    """Add the regression prediction ``out``; all input columns are kept."""
    scored = model.transform(_prepare(df, model_spec(model)))
    return _clean(scored.withColumnRenamed("_pred", out))


def classification_metrics(scored: DataFrame, label: Column, prob: str = PROB, threshold: float = 0.5
                           ) -> dict:
    """ROC AUC (ties count half), precision, recall, accuracy, F1 and log loss of scored rows.

    AUC comes from MLlib's exact curve (no binning): scores are range-partitioned and cumulated per
    partition, never gathered in one task. The other metrics are one aggregation of confusion counts.
    """
    rows = (scored.select(label.cast("double").alias("y"), F.col(prob).alias("p")).filter(F.col("y").isNotNull())
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        return _classification_metrics(rows, threshold)
    finally:
        rows.unpersist()


def _classification_metrics(rows: DataFrame, threshold: float) -> dict:
    classes = rows.agg(F.max("y").alias("hi"), F.min("y").alias("lo")).first()
    # AUC is undefined unless both classes occur among the evaluated rows.
    auc = (BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="y", metricName="areaUnderROC",
                                         numBins=0).evaluate(rows)
           if classes["hi"] == 1.0 and classes["lo"] == 0.0 else None)
    pred = (F.col("p") >= threshold).cast("double")
    eps = 1e-15
    clipped = F.least(F.greatest(F.col("p"), F.lit(eps)), F.lit(1 - eps))
    agg = rows.agg(
        F.sum(pred * F.col("y")).alias("tp"), F.sum(pred * (1 - F.col("y"))).alias("fp"),
        F.sum((1 - pred) * F.col("y")).alias("fn"), F.count(F.lit(1)).alias("n"),
        F.sum(F.when(pred == F.col("y"), 1).otherwise(0)).alias("correct"),
        F.avg(-(F.col("y") * F.log(clipped) + (1 - F.col("y")) * F.log(1 - clipped))).alias("log_loss"),
    ).first()
    tp, fp, fn, n = (agg["tp"] or 0.0), (agg["fp"] or 0.0), (agg["fn"] or 0.0), agg["n"]
    precision = tp / (tp + fp) if tp + fp else 0.0
    recall = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
    return {"roc_auc": None if auc is None else float(auc), "precision": precision, "recall": recall,
            "accuracy": (agg["correct"] / n) if n else 0.0, "f1_score": f1,
            "log_loss": float(agg["log_loss"]) if agg["log_loss"] is not None else None}


CLASSIFIER_METRICS = ["roc_auc", "precision", "recall", "accuracy", "f1_score", "log_loss"]
REGRESSOR_METRICS = ["mean_squared_error", "rmse", "mean_absolute_error", "r2_score"]


def regression_metrics(scored: DataFrame, label: str, prediction: str = "prediction") -> dict:
    """MSE, RMSE, MAE and R² in one aggregation over rows with a label."""
    rows = scored.select(F.col(label).cast("double").alias("y"), F.col(prediction).alias("p")) \
        .filter(F.col("y").isNotNull())
    err = F.col("y") - F.col("p")
    a = rows.agg(F.avg(err * err).alias("mse"), F.avg(F.abs(err)).alias("mae"),
                 F.sum(err * err).alias("ss_res"), F.variance("y").alias("var_y"),
                 F.count(F.lit(1)).alias("n")).first()
    ss_tot = (a["var_y"] or 0.0) * (a["n"] - 1) if a["n"] else 0.0
    mse = float(a["mse"]) if a["mse"] is not None else None
    return {"mean_squared_error": mse, "rmse": mse ** 0.5 if mse is not None else None,
            "mean_absolute_error": float(a["mae"]) if a["mae"] is not None else None,
            "r2_score": 1.0 - a["ss_res"] / ss_tot if ss_tot else None}


def metrics_frame(spark: SparkSession, metrics: dict, columns: list[str], extra: dict | None = None) -> DataFrame:
    """One metric row as a DataFrame with fixed column order (doubles), plus string columns in ``extra``."""
    fields = [T.StructField(c, T.DoubleType()) for c in columns]
    values = [None if metrics.get(c) is None else float(metrics[c]) for c in columns]
    for k, v in (extra or {}).items():
        fields.append(T.StructField(k, T.StringType()))
        values.append(v)
    return spark.createDataFrame([tuple(values)], T.StructType(fields))


def with_grade(df: DataFrame, auc: str = "roc_auc") -> DataFrame:
    return df.withColumn("model_quality", grade_auc(auc))


def weights(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Weights per model input: ``processed_input``, ``weight`` and per-category ``category_weights``.

    Categorical inputs list one weight per category seen in training, in category order (unseen or NULL
    categories weigh 0); numeric inputs carry one weight, the intercept is ``__INTERCEPT__``. Summing the
    applicable weights and the intercept gives the model's score on the original (unscaled) inputs. Hashed inputs
    have no weights of their own and are listed without any.
    """
    spec = model_spec(model)
    lr = [s for s in model.stages if isinstance(s, LogisticRegressionModel) or hasattr(s, "coefficients")][-1]
    coef = lr.coefficients.toArray().tolist()
    labels = {c: list(lab) for s in model.stages if s.__class__.__name__ == "StringIndexerModel"
              for c, lab in zip(s.getInputCols(), s.labelsArray)}
    # One-hot width per input: the seen categories plus the slot of unseen/NULL values (never active in
    # training, so its weight stays 0); the extra invalid slot is dropped by ``dropLast``.
    widths = {c[len("_idx_"):]: int(n) for s in model.stages if s.__class__.__name__ == "OneHotEncoderModel"
              for c, n in zip(s.getInputCols(), s.categorySizes)}
    rows, pos = [], 0
    for c in spec.categorical:
        cats = labels[c]
        rows.append((c, None, [(cat, float(coef[pos + i])) for i, cat in enumerate(cats)]))
        pos += widths[c]
    for c in spec.numeric:
        rows.append((c, float(coef[pos]), None))
        pos += 1
    rows += [(c, None, None) for c in spec.hashed]
    rows.append(("__INTERCEPT__", float(lr.intercept), None))
    schema = T.StructType([
        T.StructField("processed_input", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("category_weights", T.ArrayType(T.StructType([
            T.StructField("category", T.StringType()), T.StructField("weight", T.DoubleType())]))),
    ])
    return spark.createDataFrame(rows, schema).orderBy("processed_input")


def seeded_split(df: DataFrame, key: str, fraction: float = 0.8, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Repeatable (train, rest) split by a hash of ``seed`` and ``key``; independent of partitioning."""
    draw = seeded_fraction(key, seed)
    return df.filter(draw < fraction), df.filter(draw >= fraction)


def fit_kmeans(df: DataFrame, features: list[str], k: int = 5, seed: int = 42,
               distance: str = "euclidean", scale: bool = True) -> PipelineModel:
    """K-means on (optionally standardised) features; MLlib runs k-means|| and Lloyd steps distributed."""
    stages = [VectorAssembler(inputCols=features, outputCol="_raw_features", handleInvalid="skip")]
    if scale:
        stages.append(StandardScaler(inputCol="_raw_features", outputCol=FEATURES, withMean=True, withStd=True))
    km_input = FEATURES if scale else "_raw_features"
    stages.append(KMeans(featuresCol=km_input, predictionCol="_cluster", k=k, seed=seed,
                         distanceMeasure=distance, maxIter=50))
    return Pipeline(stages=stages).fit(df)


def assign_clusters(model: PipelineModel, df: DataFrame, out: str = "cluster") -> DataFrame:
    scored = model.transform(df).withColumnRenamed("_cluster", out)
    return scored.drop("_raw_features", FEATURES)


def centroids_in_input_units(model: PipelineModel) -> list[list[float]]:
    """Cluster centres mapped back from standardised space to the input units (model-sized)."""
    km = model.stages[-1]
    centers = [list(c) for c in km.clusterCenters()]
    scaler = [s for s in model.stages if s.__class__.__name__ == "StandardScalerModel"]
    if not scaler:
        return centers
    mean, std = scaler[0].mean.toArray(), scaler[0].std.toArray()
    return [[c[i] * std[i] + mean[i] for i in range(len(c))] for c in centers]


def centroids_table(spark: SparkSession, model: PipelineModel, features: list[str]) -> DataFrame:
    """Cluster centres in input units as a long table: ``centroid_id`` (from 1), ``feature``,
    ``numerical_value`` (model-sized: clusters times features rows)."""
    rows = [(i + 1, f, float(v)) for i, c in enumerate(centroids_in_input_units(model)) for f, v in zip(features, c)]
    return spark.createDataFrame(rows, "centroid_id int, feature string, numerical_value double")
