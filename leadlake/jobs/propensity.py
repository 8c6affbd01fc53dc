"""Model reply propensity from tags and lead sources to prioritize the leads likeliest to reply."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlake.functions import crm
from leadlake.operators.joins import join_skewed
from leadlake.operators.ranking import top_k
from leadlake.params import REPORT_TIME, as_utc
from leadlake.plans import facts
from leadlake.session import create_local_df, new_scratch_path, stage
from leadlake.sources.tables import StoredTable
from leadlake.warehouse import Warehouse

log = logging.getLogger(__name__)

WEIGHT_SCHEMA = "feature string, weight double"

# Smoothing pseudo-count: shrinks each feature's reply rate toward the base rate, so rare features
# carry little weight.
PRIOR_STRENGTH = 20.0

_BASELINE = "baseline"
_TAG = "tag:"
_SOURCE = "source:"


def _features() -> Column:
    tags = F.transform(crm.tag_slugs(), lambda tag: F.concat(F.lit(_TAG), tag))
    source = F.concat(F.lit(_SOURCE), crm.default_if_empty("lead_source"))
    return F.array_append(F.coalesce(tags, F.array()), source).alias("features")


@dataclass(frozen=True)
class ReplyModel:
    """A reply model stored as a queryable table of tag and source weights, of any cardinality.

    A weight measures how far a feature's reply log-odds deviate from the average. Tags overlap, so
    a plain sum would be overconfident; a logistic regression on the sum calibrates the scale.
    """

    weights: DataFrame

    @staticmethod
    def fit(contacts: DataFrame) -> ReplyModel:
        """Fit the model on ``tag_list`` and ``lead_source``, with ``engaged`` as the label."""
        spark = contacts.sparkSession
        label = F.col("engaged").cast("double").alias("label")
        example_id = F.monotonically_increasing_id().alias("example")
        examples = stage(contacts.select(example_id, _features(), label))
        (positive_count,) = examples.measure(F.count_if(F.col("label") == 1))
        base_rate = (positive_count + 1) / (examples.count + 2)
        base_log_odds = math.log(base_rate / (1 - base_rate))
        if positive_count in (0, examples.count):
            # With only one class there is nothing to learn, so return a baseline-only model.
            return ReplyModel(
                create_local_df(spark, [(_BASELINE, base_log_odds)], WEIGHT_SCHEMA)
            )

        def log_odds_ratio(reply_count: Column, total_count: Column) -> Column:
            rate = (reply_count + PRIOR_STRENGTH * base_rate) / (
                total_count + PRIOR_STRENGTH
            )
            return F.log(rate / (1 - rate)) - base_log_odds

        exploded = examples.rows.select(
            "example", "label", F.explode("features").alias("feature")
        )
        feature_counts = stage(
            exploded.groupBy("feature").agg(
                F.sum("label").alias("replied"), F.count("*").alias("uses")
            )
        ).rows
        # Leave-one-out encoding avoids target leakage: each contact is scored like a new lead.
        leave_one_out = log_odds_ratio(
            F.col("replied") - F.col("label"), F.col("uses") - 1
        )
        encoded = stage(
            join_skewed(exploded, feature_counts, "feature", ["example"])
            .groupBy("example", "label")
            .agg(F.sum(leave_one_out).alias("evidence"))
        ).rows
        lr = LogisticRegression(regParam=1 / examples.count, standardization=False)
        lr_model = lr.fit(
            encoded.withColumn("features", array_to_vector(F.array("evidence")))
        )
        weight = float(lr_model.coefficients[0]) * log_odds_ratio(
            F.col("replied"), F.col("uses")
        )
        baseline = create_local_df(
            spark, [(_BASELINE, lr_model.intercept)], WEIGHT_SCHEMA
        )
        return ReplyModel(
            feature_counts.select("feature", weight.alias("weight")).unionByName(
                baseline
            )
        )

    def save(self, path: str) -> None:
        StoredTable(self.weights.sparkSession, path, WEIGHT_SCHEMA).replace(
            self.weights
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> ReplyModel:
        return ReplyModel(StoredTable(spark, path, WEIGHT_SCHEMA).read())

    def score(self, contacts: DataFrame, *extra_columns: str) -> DataFrame:
        """Return each contact's ``reply_probability``, passing through ``extra_columns``.

        Tags and sources not seen in training have zero weight.
        """
        exploded = contacts.select(
            "contact_id", *extra_columns, F.explode(_features()).alias("feature")
        )
        baseline = (
            self.weights.filter(F.col("feature") == _BASELINE)
            .agg(F.sum("weight"))
            .scalar()
        )
        log_odds = baseline + F.zeroifnull("evidence")
        return (
            join_skewed(exploded, self.weights, "feature", ["contact_id"], "left")
            .groupBy("contact_id", *extra_columns)
            # Decimal sums are order-independent, so identical features give identical scores.
            .agg(
                F.sum(F.col("weight").cast("decimal(18,12)"))
                .cast("double")
                .alias("evidence")
            )
            .select(
                "contact_id",
                *extra_columns,
                (1 / (1 + F.exp(-log_odds))).alias("reply_probability"),
            )
        )

    def strongest_tags(self, limit: int = 10) -> DataFrame:
        """Return the tags with the largest positive and negative effects on the odds of a reply."""
        tags = self.weights.filter(F.col("feature").startswith(_TAG)).select(
            F.substr("feature", F.lit(len(_TAG) + 1)).alias("tag_slug"),
            F.exp("weight").alias("odds_ratio"),
        )
        odds = F.col("odds_ratio")
        effects = {"raises": (odds > 1, odds.desc()), "lowers": (odds < 1, odds.asc())}
        positive_tags, negative_tags = (
            top_k(
                tags.filter(condition), [order_by, "tag_slug"], limit, "tag_rank"
            ).select(F.lit(effect).alias("effect"), "*")
            for effect, (condition, order_by) in effects.items()
        )
        return positive_tags.unionByName(negative_tags)


def reply_propensity(
    warehouse: Warehouse, model_path: str, cutoff: datetime | str
) -> DataFrame:
    """Fit and save a model on the leads added before ``cutoff``, and score those added since.

    The scored leads' actual label, ``engaged``, is returned too but is never used for training.
    """
    is_new = F.coalesce(F.col("date_added_utc") >= as_utc(cutoff), F.lit(False))
    labeled = warehouse.contacts.join(
        facts.replies(warehouse), "contact_id", "left"
    ).select(
        "contact_id",
        "tag_list",
        "lead_source",
        F.isnotnull("engaged").alias("engaged"),
        is_new.alias("is_new"),
    )
    contacts = stage(labeled).rows
    model = ReplyModel.fit(contacts.filter(~F.col("is_new")))
    model.save(model_path)
    for tag in model.strongest_tags().collect():
        log.info(
            "'%s' %s the odds of a reply: x %.2f",
            tag.tag_slug,
            tag.effect,
            tag.odds_ratio,
        )
    return model.score(contacts.filter(F.col("is_new")), "engaged")


def run_reply_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the reply model on older leads and score those added in the last 30 days."""
    warehouse = Warehouse.open(spark, data_dir, REPORT_TIME)
    return reply_propensity(
        warehouse, new_scratch_path(spark, "model"), warehouse.days_ago(30)
    )
