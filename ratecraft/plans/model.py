"""A default-risk model: logistic regression on the cleaned applicant features.

Categorical features are hashed into a fixed number of inputs, and numeric features are compressed with a signed log, which keeps
extreme amounts and day counts from dominating the fit. Training uses Spark
ML's distributed L-BFGS over the labelled rows that are not held out; every
cleaned row is then scored with its probability of default.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.columns import nan_to_null
from ratecraft.operators import clean as cleaning
from ratecraft.operators import scorecard
from ratecraft.operators.dedup import deduplicate
from ratecraft.plans import loans
from ratecraft.session import materialize, scratch_folder
from ratecraft.sources.csv_lines import parse_lines
from ratecraft.sources.tables import read_table
from ratecraft.sources.views import write_table
from ratecraft.spec import TableSpec

# Rows whose id is NULL or divisible by HOLDOUT_MODULUS are kept out of training.
HOLDOUT_MODULUS = 5


def held_out(spec: TableSpec) -> Column:
    ident = F.col(spec.id_column)
    return ident.isNull() | (F.pmod(ident, F.lit(HOLDOUT_MODULUS)) == 0)


def labelled(spec: TableSpec) -> Column:
    return F.col(spec.label).isin(0, 1)


def _signed_log(c: str) -> Column:
    """Finite for every input: infinities count as the largest doubles, a value missing after filling as 0."""
    x = nan_to_null(F.col(c).cast("double"))
    return F.coalesce(F.signum(x) * F.least(F.log1p(F.abs(x)), F.lit(710.0)), F.lit(0.0))


def features(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add model inputs: ``_n_<col>`` signed logs of the numeric columns, and ``_label``."""
    return df.select(
        "*",
        *[_signed_log(c).alias(f"_n_{c}") for c in spec.numeric],
        F.col(spec.label).cast("double").alias("_label"),
    )


def pipeline(spec: TableSpec, reg_param: float = 0.01, width: int = 4096) -> Pipeline:
    """Categories are hashed into ``width`` inputs, so no list of their values is ever gathered."""
    return Pipeline(
        stages=[
            FeatureHasher(inputCols=list(spec.categorical), outputCol="_categories", numFeatures=width),
            VectorAssembler(
                inputCols=["_categories", *[f"_n_{c}" for c in spec.numeric]], outputCol="_features", handleInvalid="keep"
            ),
            LogisticRegression(
                featuresCol="_features", labelCol="_label", maxIter=100, regParam=reg_param, elasticNetParam=0.0
            ),
        ]
    )


def fit(cleaned: DataFrame, spec: TableSpec) -> PipelineModel:
    """Fit on the labelled rows of ``cleaned``."""
    train = features(cleaned, spec).where(labelled(spec)).persist()
    try:
        return pipeline(spec).fit(train)
    finally:
        train.unpersist()


def score(model: PipelineModel, cleaned: DataFrame, spec: TableSpec) -> DataFrame:
    """Every row's id, label and probability of default."""
    scored = model.transform(features(cleaned, spec))
    return scored.select(
        spec.id_column,
        spec.label,
        vector_to_array("probability").getItem(1).alias("default_probability"),
    )


def default_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the folder's cleaned applications, write every row's score, return the scores."""
    spec = loans.load_spec(spark, folder)
    cleaned = loans.cleaned(spark, folder)
    model = fit(cleaned.where(~held_out(spec)), spec)
    out = scratch_folder(spark, "default-scores")
    score(model, cleaned, spec).write.parquet(out)
    return spark.read.parquet(out)


def keep_scorer(spark: SparkSession, history: DataFrame, spec: TableSpec, path: str) -> None:
    """Fit fills and model on ``history`` (unique rows) and keep both under ``path`` for later deliveries."""
    fills = cleaning.fit(history, spec, relative_error=0.0)
    cleaning.save_fills(spark, fills, f"{path}/fills")
    fit(cleaning.apply_fills(history, fills), spec).write().save(f"{path}/model")


def score_with(spark: SparkSession, rows: DataFrame, spec: TableSpec, path: str) -> DataFrame:
    """Score the unique rows of ``rows`` with what :func:`keep_scorer` kept under ``path``."""
    fills = cleaning.load_fills(spark, f"{path}/fills")
    filled = cleaning.apply_fills(deduplicate(rows), fills)
    return score(PipelineModel.load(f"{path}/model"), filled, spec)


def score_new_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Learn default risk from the folder's applications and score those delivered as CSV lines.

    Gaps in new rows take the values fitted on the loaded applications, and new categories
    are hashed like known ones.
    """
    spec = loans.load_spec(spark, folder)
    kept = scratch_folder(spark, "default-scorer")
    keep_scorer(spark, materialize(loans.drop_duplicates(spark, folder), "unique-applications"), spec, kept)
    arrived = parse_lines(read_table(spark, folder, "application_csv"), spec.schema())
    return materialize(score_with(spark, arrived, spec, kept), "new-application-scores")


def credit_scorecard(spark: SparkSession, folder: str, scores_out: str | None = None) -> DataFrame:
    """Points for each value or range of each applicant feature; their sum ranks applicants, more meaning less risk.

    Learned without the rows held out from the risk model. The score of every cleaned application is written to
    ``scores_out`` and the scorecard to a folder of its own, both under the checkpoint folder if not given.
    """
    spec = loans.load_spec(spark, folder)
    rows = materialize(loans.cleaned(spark, folder), "scorecard-applications")
    train = rows.where(~held_out(spec) & labelled(spec))
    features = scorecard.fit_scorecard(train, spec.categorical, spec.numeric, spec.label)
    scores = rows.select(spec.id_column, spec.label, scorecard.score(features).alias("score"))
    write_table(scores, scores_out or scratch_folder(spark, "credit-scores"))
    card = [(g.feature, g.value, g.lower, g.upper, g.points) for groups in features for g in groups]
    table = spark.createDataFrame(card, "feature string, value string, lower double, upper double, points int")
    return write_table(table.coalesce(1), scratch_folder(spark, "credit-scorecard"))
