"""Which traits of a journey drive early churn when all others are held equal."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.functions import month_index
from retentio.plans.journeys import EARLY_TENURE
from retentio.sources.storage import materialise

DRIVERS = ["offer_name", "frequency", "payment_origin", "psp", "source"]
RESULT = "attribute string, value string, journeys long, churned long, odds_ratio double"


def churn_drivers(tenures: DataFrame, early: int = EARLY_TENURE, attributes=DRIVERS) -> DataFrame:
    """Journeys, early churners and odds ratio per attribute value, from one joint model.

    ``tenures`` has one row per journey. Journeys that began too shortly before the latest
    one to show their outcome are left out. The model is a logistic regression on all
    values together, whose effects are held down by half the sum of their squares; an
    odds ratio above 1 means more churn than the journey's other traits explain. A missing
    value has no effect and no row. Without both outcomes the result is empty.

    Journeys with equal traits are summed first, so the fit's passes read one row per
    combination of traits. The driver holds one number per attribute value.
    """
    spark = tenures.sparkSession
    latest = F.lit(tenures.agg(F.max("journey_start_ts")).first()[0]).cast("timestamp_ntz")
    settled = tenures.where(month_index(latest, "journey_start_ts") > early)
    churned = F.coalesce(F.col("tenure") <= early, F.lit(False)).cast("double")
    # Equal values of two attributes are two traits, so each begins with its attribute's number.
    traits = F.array_compact(F.array(*[F.concat(F.lit(f"{i} "), F.col(a)) for i, a in enumerate(attributes)]))
    groups = materialise(settled.groupBy(traits.alias("traits"), churned.alias("label")).agg(F.count("*").cast("double").alias("journeys")))
    total, left, known = groups.agg(F.sum("journeys"), F.sum(F.col("journeys") * F.col("label")), F.max(F.size("traits"))).first()
    if not total or not known or not 0 < left < total:
        return spark.createDataFrame([], RESULT)
    values = groups.select(F.explode("traits").alias("trait"), "journeys", "label").groupBy("trait").agg(
        F.sum("journeys").cast("long").alias("journeys"), F.sum(F.col("journeys") * F.col("label")).cast("long").alias("churned")
    )
    vectors = CountVectorizer(inputCol="traits", outputCol="features", vocabSize=2**31 - 1).fit(groups)
    # Spark divides the loss by the number of journeys, so the penalty is divided too.
    regression = LogisticRegression(weightCol="journeys", regParam=1 / total, standardization=False, maxIter=1000, tol=1e-12)
    effects = regression.fit(vectors.transform(groups)).coefficients.toArray().tolist()
    fitted = spark.createDataFrame(list(zip(vectors.vocabulary, effects)), "trait string, effect double")
    number = F.substring_index("trait", " ", 1).cast("int")
    return values.join(fitted, "trait").select(
        F.array(*[F.lit(a) for a in attributes])[number].alias("attribute"), F.expr("substring(trait, instr(trait, ' ') + 1)").alias("value"),
        "journeys", "churned", F.exp("effect").alias("odds_ratio"),
    )
