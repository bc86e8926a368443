"""Exploratory study: who was asked, and which kinds of customer are interested."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from leadrank.functions.exact import rounded_ratio, widen_integer
from leadrank.operators import distributions, estimates, profiles, segments
from leadrank.operators.cleaning import filter_answered, clean, recode
from leadrank.operators.correlation import lower_correlations
from leadrank.operators.segments import Comparison
from leadrank.operators.tallies import unpivot_categories, count_values
from leadrank.session import run_concurrently
from leadrank.sources.publishing import new_version, publish
from leadrank.sources.schemas import NUMERIC_ATTRIBUTES, TEXT_ATTRIBUTES
from leadrank.sources.scratch import (
    create_literal_table,
    materialize,
    resolve_output_folder,
)
from leadrank.sources.tables import read_table

# The hypotheses, in report order. Each says: the first segment is more interested than the last.
HYPOTHESES = (
    Comparison("age", {"over_45": "> 45", "up_to_45": "<= 45"}),
    Comparison("gender", {"female": "= 'Female'", "male": "= 'Male'"}),
    Comparison("driving_license", {"licensed": "= 1", "unlicensed": "= 0"}),
    Comparison("vintage", {"over_150": "> 150", "up_to_150": "<= 150"}),
    Comparison(
        "vehicle_age",
        {
            level: f"= '{level}'"
            for level in ("under_1_year", "between_1_2_years", "over_2_years")
        },
    ),
    Comparison("vehicle_damage", {"damaged": "= 1", "not_damaged": "= 0"}),
    Comparison("previously_insured", {"insured": "= 1", "not_insured": "= 0"}),
    Comparison("annual_premium", {"over_30000": "> 30000", "up_to_30000": "<= 30000"}),
)
INSIGHT_ATTRIBUTES = ("age", "vehicle_age", "vehicle_damage", "annual_premium")

# Chart limits, all exclusive: region groups worth a dot, and premiums shown in the box plot.
CHARTED_REGION_SIZES = (1_000, 20_000)
BOX_PREMIUM_LIMIT = 100_000

NUMERIC_FLAGS = ("driving_license", "previously_insured")
FLAG_ATTRIBUTES = (*NUMERIC_FLAGS, "vehicle_damage")


@dataclass(frozen=True)
class Exploration:
    """The tables behind the study's charts.

    All but the correlations derive from two sets of counts. A single report counts only the
    columns it needs; :meth:`with_stored_counts` counts everything once for all reports.
    """

    survey: DataFrame
    stored_numbers: DataFrame | None = None
    stored_texts: DataFrame | None = None

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str) -> Exploration:
        return cls(read_table(spark, data_dir, "survey"))

    def with_stored_counts(self) -> Exploration:
        counts = [self._numbers(NUMERIC_ATTRIBUTES), self._texts(NUMERIC_FLAGS)]
        numbers, texts = run_concurrently(self.survey.sparkSession, materialize, counts)
        return replace(self, stored_numbers=numbers, stored_texts=texts)

    def _numbers(self, attributes: Sequence[str]) -> DataFrame:
        """A tally of cleaned numeric attributes, split by response."""
        if self.stored_numbers is not None:
            return self.stored_numbers.filter(col("attribute").isin(*attributes))
        return count_values(clean(self.survey), attributes, ["response"])

    def _texts(self, flags: Sequence[str] = ()) -> DataFrame:
        """Counts of each combination of the raw text attributes, some flags and the response."""
        if self.stored_texts is not None:
            return self.stored_texts
        combinations = self.survey.groupBy(*TEXT_ATTRIBUTES, *flags, "response")
        return combinations.agg(expr("count(*) AS n"))

    def _categories(self, text_attributes: Sequence[str]) -> DataFrame:
        """Answered counts ``(attribute, category, response, n)`` of the flags and some texts."""
        counts = recode(filter_answered(self._texts(NUMERIC_FLAGS)))
        return unpivot_categories(
            counts, [*FLAG_ATTRIBUTES, *text_attributes], ["response", "n"]
        )

    def numeric_profile(self) -> DataFrame:
        return profiles.numeric_profile(
            self._numbers(NUMERIC_ATTRIBUTES), NUMERIC_ATTRIBUTES
        )

    def categorical_profile(self) -> DataFrame:
        counts = unpivot_categories(self._texts(), TEXT_ATTRIBUTES, ["n"])
        return profiles.categorical_profile(counts, TEXT_ATTRIBUTES)

    def category_combos(self) -> DataFrame:
        return segments.ranked_combinations(self._texts(), TEXT_ATTRIBUTES)

    def response_overview(self) -> DataFrame:
        means = {
            "mean_age": "age",
            "mean_premium": "annual_premium",
            "mean_vintage": "vintage",
        }
        counts = filter_answered(
            self._numbers(["response", "driving_license", *means.values()])
        )
        licences = f"if(attribute = 'driving_license', {widen_integer('value')} * n, 0)"
        classes = counts.groupBy("response").agg(
            expr("sum(if(attribute = 'response', n, 0)) AS n"),
            expr(f"bigint(sum({licences})) AS license_sum"),
            *(
                expr(
                    f"sum(double(value) * n) FILTER (WHERE attribute = '{attribute}')"
                    f" / sum(n) FILTER (WHERE attribute = '{attribute}') AS {name}"
                )
                for name, attribute in means.items()
            ),
        )
        # There are two classes at most, so they fit into one row beside their total.
        both = classes.selectExpr(
            "collect_list(struct(*)) AS classes", "sum(n) AS total"
        )
        return both.selectExpr("inline(classes)", "total").selectExpr(
            "response", "n", "n / total AS share", "license_sum", *means
        )

    def response_shares(self) -> DataFrame:
        cells = self._categories(["vehicle_age"]).groupBy(
            "attribute", "category", "response"
        )
        return segments.with_attribute_shares(cells.agg(expr("sum(n) AS n")))

    def interest_crosstabs(self) -> DataFrame:
        return segments.crosstabs(self._categories(["gender", "vehicle_age"]))

    def channel_interest(self) -> DataFrame:
        counts = filter_answered(self._numbers(["policy_sales_channel"]))
        channels = counts.groupBy(col("value").alias("policy_sales_channel"))
        return channels.agg(*segments.size_and_interest())

    def region_response_counts(self) -> DataFrame:
        smallest, largest = CHARTED_REGION_SIZES
        return filter_answered(self._numbers(["region_code"])).selectExpr(
            "value AS region_code",
            "response",
            "n",
            f"n > {smallest} AND n < {largest} AS charted",
        )

    def numeric_histograms(self) -> DataFrame:
        return distributions.histograms(self._numbers(NUMERIC_ATTRIBUTES))

    def histograms_by_response(self) -> DataFrame:
        counts = filter_answered(self._numbers(["age", "vintage"]))
        return distributions.histograms(counts, {"response": (0, 1)})

    def box_by_response(self) -> DataFrame:
        counts = filter_answered(self._numbers(["age", "vintage", "annual_premium"]))
        shown = counts.filter(
            f"attribute <> 'annual_premium' OR value < {BOX_PREMIUM_LIMIT}"
        )
        return distributions.box_summaries(shown, ["response"])

    def correlation_matrix(self) -> DataFrame:
        return lower_correlations(clean(self.survey), NUMERIC_ATTRIBUTES)


CHART_TABLES = (
    Exploration.numeric_profile,
    Exploration.categorical_profile,
    Exploration.category_combos,
    Exploration.box_by_response,
    Exploration.correlation_matrix,
    Exploration.response_overview,
    Exploration.response_shares,
    Exploration.interest_crosstabs,
    Exploration.channel_interest,
    Exploration.region_response_counts,
    Exploration.numeric_histograms,
    Exploration.histograms_by_response,
)


def explore_survey(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the table behind every chart to one report folder, and return its index.

    The folder ``exploration`` is published as a whole, once its index has been written.
    """
    study = Exploration.of(spark, data_dir).with_stored_counts()
    with new_version(
        spark, f"{resolve_output_folder(spark, out_dir)}/exploration"
    ) as folder:

        def write(report: Callable[[Exploration], DataFrame]) -> tuple[str, int, int]:
            table = report(study)
            path = f"{folder}/{report.__name__}"
            table.write.parquet(path)
            stored = spark.read.schema(table.schema).parquet(path)
            return report.__name__, stored.count(), len(stored.columns)

        entries = run_concurrently(spark, write, CHART_TABLES)
        index = create_literal_table(
            spark, entries, "report string, n_rows bigint, n_columns int"
        )
        index.write.parquet(f"{folder}/index")
    return spark.read.schema(index.schema).parquet(f"{folder}/index")


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Range, mean, exact median, spread, skew and kurtosis of every numeric attribute."""
    return Exploration.of(spark, data_dir).numeric_profile()


def approx_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles and distinct counts of every numeric attribute, from fixed-size sketches."""
    survey = clean(read_table(spark, data_dir, "survey"))
    return estimates.approx_profile(survey, NUMERIC_ATTRIBUTES)


def categorical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, variety and commonest value of every text attribute, as exported."""
    return Exploration.of(spark, data_dir).categorical_profile()


def category_combos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kinds of customer, by gender, vehicle age and damage, commonest first."""
    return Exploration.of(spark, data_dir).category_combos()


def response_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance, licence holders, and mean age, premium and tenure for each answer."""
    return Exploration.of(spark, data_dir).response_overview()


def response_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """How customers divide by answer and by licence, insurance, vehicle age or damage."""
    return Exploration.of(spark, data_dir).response_shares()


def interest_crosstabs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers and interest rate in each category of the categorical attributes."""
    return Exploration.of(spark, data_dir).interest_crosstabs()


def channel_interest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers, and interested customers, per sales channel."""
    return Exploration.of(spark, data_dir).channel_interest()


def region_response_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers per region and answer, marking the mid-sized groups that are charted."""
    return Exploration.of(spark, data_dir).region_response_counts()


def numeric_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 25-bin histogram of every numeric attribute."""
    return Exploration.of(spark, data_dir).numeric_histograms()


def histograms_by_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age and tenure histograms of both answers, on shared bins."""
    return Exploration.of(spark, data_dir).histograms_by_response()


def box_by_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box plot figures of age, tenure and premium for each answer."""
    return Exploration.of(spark, data_dir).box_by_response()


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson's correlation between every two numeric attributes, the answer included."""
    return Exploration.of(spark, data_dir).correlation_matrix()


def hypothesis_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment interest rates and a verdict for each of the eight hypotheses."""
    customers = filter_answered(clean(read_table(spark, data_dir, "survey")))
    return segments.compare_segments(customers, HYPOTHESES).selectExpr(
        "comparison AS hypothesis",
        "segment",
        "attribute",
        "n",
        "interested",
        "try_divide(100 * interested, n) AS pct",
        "verdict",
    )


def key_insights(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the business report's findings: interest by age, vehicle age, damage and premium."""
    customers = filter_answered(clean(read_table(spark, data_dir, "survey")))
    reported = [claim for claim in HYPOTHESES if claim.attribute in INSIGHT_ATTRIBUTES]
    findings = segments.compare_segments(customers, reported).selectExpr(
        "attribute",
        "label AS segment",
        "n - interested AS not_interested",
        "interested",
        f"{rounded_ratio('100 * interested', 'n', 2)} AS pct",
    )
    return publish(findings, f"{resolve_output_folder(spark, out_dir)}/key_insights")


def interest_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interest on both sides of every possible threshold of age, tenure and premium."""
    customers = filter_answered(clean(read_table(spark, data_dir, "survey")))
    counts = count_values(customers, ["age", "vintage", "annual_premium"], ["response"])
    return segments.threshold_rates(counts)
