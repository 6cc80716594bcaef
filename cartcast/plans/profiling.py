"""Jobs that profile the event log and its training sets before modelling."""

from pyspark.sql import DataFrame, SparkSession

from cartcast.functions.events import category_level
from cartcast.functions.times import MINUTE
from cartcast.operators import audits, categories, profiling, sketches
from cartcast.operators.cleaning import (
    filter_categories_by_regex,
    get_valid_rows,
    standardise_and_deduplicate,
)
from cartcast.operators.features import BASE_FEATURES
from cartcast.operators.labels import base_training_set
from cartcast.operators.quantiles import unpivot_measures, describe
from cartcast.operators.sessions import purchases_with_sessions
from cartcast.plans.common import read_modelled_log
from cartcast.plans.events import purchase_sessions, session_stats
from cartcast.runtime import materialise, create_small_dataframe, union_all
from cartcast.settings import OPEN_WINDOWS, TWO_DAY_WINDOWS, Windows
from cartcast.sources.tables import read_event_log


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and distinct values in each column of the raw log."""
    return profiling.column_profile(read_event_log(spark, data_dir).drop("event_id"))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts across the cleaning steps, and count invalid prices and unknown brands."""
    return audits.cleaning_counts(read_event_log(spark, data_dir))


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate rows in the raw log, each with the id of its first occurrence."""
    return audits.find_duplicate_rows(read_event_log(spark, data_dir))


def event_type_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the event count, share of events and distinct user count per event type in the raw log."""
    events_df = read_event_log(spark, data_dir)
    counts_df = profiling.value_counts(
        events_df, ["event_type"], "n_events", n_users="count(DISTINCT user_id)"
    )
    return counts_df.select("event_type", "n_events", "share", "n_users")


def describe_measures(
    spark: SparkSession, data_dir: str, *, windows: Windows = TWO_DAY_WINDOWS
) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for prices, sessions and purchase sessions."""
    sessions_df, purchases_df = _session_populations(spark, data_dir, windows)
    rename_map = {
        name: f"purchase_{name}" for name in ("session_duration", "session_events")
    }
    measure_names = ["price", *rename_map, *rename_map.values()]
    measure_dfs = [
        unpivot_measures(
            standardise_and_deduplicate(read_event_log(spark, data_dir)), ["price"]
        ),
        unpivot_measures(sessions_df, list(rename_map)),
        unpivot_measures(
            purchases_df.withColumnsRenamed(rename_map), list(rename_map.values())
        ),
        # Add null placeholders so that measures with no values still appear in the output.
        create_small_dataframe(
            spark,
            [(name, None) for name in measure_names],
            "measure string, value double",
        ),
    ]
    return describe(union_all(measure_dfs), "value", ["measure"])


def session_size_density(
    spark: SparkSession, data_dir: str, *, windows: Windows = TWO_DAY_WINDOWS
) -> DataFrame:
    """Compute kernel density estimates of session size for all sessions and for purchase sessions."""
    populations = zip(
        ("all", "purchase"), _session_populations(spark, data_dir, windows), strict=True
    )
    sizes_df = union_all(
        df.selectExpr(f"'{name}' AS population", "session_events")
        for name, df in populations
    )
    return profiling.kernel_density(sizes_df, "session_events", ["population"])


def purchase_session_histograms(
    spark: SparkSession, data_dir: str, *, windows: Windows = TWO_DAY_WINDOWS
) -> DataFrame:
    """Compute histograms of event count (30 bins) and duration in minutes (40 bins) for purchase sessions."""
    purchases_df = materialise(purchase_sessions(spark, data_dir, windows=windows))
    histogram_specs = {
        "events": ("session_events", 30),
        "minutes": (f"session_duration / {MINUTE}", 40),
    }
    return union_all(
        profiling.histogram(
            purchases_df.selectExpr(f"'{name}' AS measure", f"{expr} AS x"),
            "x",
            bins,
            ["measure"],
        )
        for name, (expr, bins) in histogram_specs.items()
    ).selectExpr("measure", "bin", "bin_start", "bin_end", "n_rows AS n_purchases")


def _session_populations(
    spark: SparkSession, data_dir: str, windows: Windows
) -> tuple[DataFrame, DataFrame]:
    sessions_df = materialise(session_stats(spark, data_dir))
    return sessions_df, purchases_with_sessions(
        read_modelled_log(spark, data_dir), sessions_df, windows
    )


def category_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by purchase count, with their share of purchases, and flag those with none."""
    return categories.category_sales(read_event_log(spark, data_dir))


def category_pattern_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    pattern: str = "electronics|computers|appliances",
) -> DataFrame:
    """Count cleaned events per category code matching `pattern`, to estimate the data volume for a broader model."""
    events_df = standardise_and_deduplicate(
        filter_categories_by_regex(read_event_log(spark, data_dir), pattern)
    )
    return profiling.value_counts(events_df, ["category_code"], "n_events").selectExpr(
        "category_code",
        f"{category_level('category_code', 1)} AS main_category",
        "n_events",
        "share",
    )


def top_brands(spark: SparkSession, data_dir: str, *, n: int = 20) -> DataFrame:
    """Return the top `n` known brands by cleaned event count."""
    return categories.busiest_brands(
        standardise_and_deduplicate(read_event_log(spark, data_dir)), n
    )


def price_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 100
) -> DataFrame:
    """Compute an equal-width histogram of cleaned event prices, to help spot outliers."""
    prices_df = unpivot_measures(
        standardise_and_deduplicate(read_event_log(spark, data_dir)), ["price"]
    )
    histogram_df = profiling.histogram(prices_df, "value", bins, ["measure"])
    return histogram_df.selectExpr("bin", "bin_start", "bin_end", "n_rows AS n_events")


def window_summary(
    spark: SparkSession, data_dir: str, *, windows: Windows = TWO_DAY_WINDOWS
) -> DataFrame:
    """Summarise the size and time range of the observation window, the prediction window and the period after."""
    return audits.window_totals(
        audits.window_activity(
            standardise_and_deduplicate(read_modelled_log(spark, data_dir)), windows
        )
    )


def window_buyer_flags(
    spark: SparkSession, data_dir: str, *, windows: Windows = TWO_DAY_WINDOWS
) -> DataFrame:
    """Flag whether each user active in the observation or prediction window made a purchase in that window."""
    activity_df = audits.window_activity(
        get_valid_rows(read_modelled_log(spark, data_dir)), windows
    )
    return activity_df.filter("window_name != 'later'").select(
        "window_name", "user_id", "bought"
    )


def label_coverage(
    spark: SparkSession, data_dir: str, *, windows: Windows = TWO_DAY_WINDOWS
) -> DataFrame:
    """Measure the base training set's coverage of future buyers and its class balance."""
    return audits.buyer_coverage(read_modelled_log(spark, data_dir), windows)


def leakage_audit(
    spark: SparkSession, data_dir: str, *, windows: Windows = OPEN_WINDOWS
) -> DataFrame:
    """Check for overlap between the feature and label periods, and for target leakage from past purchases."""
    return audits.leakage_checks(read_event_log(spark, data_dir), windows)


def feature_correlations(
    spark: SparkSession, data_dir: str, *, windows: Windows = TWO_DAY_WINDOWS
) -> DataFrame:
    """Compute the correlation matrix of the base features and the label, to find redundant features."""
    return profiling.correlations(
        base_training_set(read_event_log(spark, data_dir), windows),
        [*BASE_FEATURES, "label"],
    )


def class_profile(
    spark: SparkSession, data_dir: str, *, windows: Windows = TWO_DAY_WINDOWS
) -> DataFrame:
    """Compare base feature means between future buyers and non-buyers."""
    return profiling.class_means(
        base_training_set(read_event_log(spark, data_dir), windows), BASE_FEATURES
    )


def approx_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of users, buyers, sessions, products, categories and brands in a single scan."""
    columns = (
        "user_id",
        "user_session",
        "product_id",
        "category_id",
        "category_code",
        "brand",
    )
    measure_exprs = {name: name for name in columns} | {
        "buyers": "if(event_type = 'purchase', user_id, NULL)"
    }
    return sketches.estimate_cardinalities(
        read_event_log(spark, data_dir), measure_exprs
    )


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles per category in a single scan, with a relative rank error of at most 0.001."""
    return sketches.estimate_quartiles(
        read_event_log(spark, data_dir), "price", ["category_code"]
    )
