"""Jobs over the labelled feature history: validation, profiles and training-set preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.operators import profiling as P
from surgeline.operators import sampling as SA
from surgeline.schemas import FEATURES, MARKET_FEATURES
from surgeline.session import run_folder, use_utc
from surgeline.sources import feature_history as FH

ROW_IDS = ["pump_index", "resolution", "date", "gt"]


def history(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return FH.read_history(spark, root)


def read_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct valid feature rows; invalid rows are quarantined with their reason."""
    valid, invalid = FH.validate(history(spark, root))
    out = out or run_folder(spark, "read_features")
    invalid.write.mode("overwrite").parquet(f"{out}/quarantine")
    return valid


def clean_features(spark: SparkSession, root: str, policy: str = "finite") -> DataFrame:
    """Model-ready feature rows under the ``drop``, ``zero`` or ``finite`` policy."""
    cleaned = SA.clean(history(spark, root), policy)
    return cleaned.select("pump_index", "resolution", "date", *FEATURES, "gt")


def frequency_encoded(df: DataFrame, basis: DataFrame | None = None) -> DataFrame:
    """Adds ``symbol_freq``: rows of ``basis`` (default ``df`` itself) with the same symbol."""
    basis = df if basis is None else basis
    counts = basis.groupBy("symbol").agg(F.count(F.lit(1)).alias("symbol_freq"))
    return df.join(counts, "symbol", "left").fillna(0, subset=["symbol_freq"])


def frequency_encode(spark: SparkSession, root: str) -> DataFrame:
    """Each row's symbol frequency over all stored rows and resolutions."""
    return frequency_encoded(history(spark, root)).select("pump_index", "resolution", "date", "symbol", "symbol_freq")


INPUT_SETS = {
    12: FEATURES,
    13: ["pump_index", *FEATURES],
    14: ["pump_index", *FEATURES, "symbol_freq"],
}


def aligned_inputs(df: DataFrame, inputs: list[str]) -> DataFrame:
    """Adds ``inputs``, the model inputs in order as doubles; an absent input is 0."""
    present = set(df.columns)
    cols = [F.col(c).cast("double") if c in present else F.lit(0.0) for c in inputs]
    return df.withColumn("inputs", F.array(*cols))


def align_features(spark: SparkSession, root: str, feature_set: int = 13) -> DataFrame:
    """Model inputs in the fixed order of feature set 12, 13 or 14 after the ``finite`` cleaning."""
    df = SA.clean(history(spark, root), "finite")
    if feature_set == 14:
        df = frequency_encoded(df)
    return aligned_inputs(df, INPUT_SETS[feature_set]).select(*ROW_IDS, "inputs")


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Pump and normal rows per resolution and overall, with their shares."""
    return P.class_balance(history(spark, root)).select("resolution", "gt", "n", "share")


def class_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean of each market feature's finite values for pump and normal rows per resolution."""
    long = P.long_form(history(spark, root), ["resolution", "gt"], MARKET_FEATURES)
    return P.class_means(long).select("resolution", "gt", "feature", "n", "non_finite", "mean")


def describe_features(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of every feature's finite values per resolution."""
    long = P.long_form(history(spark, root), ["resolution"], FEATURES)
    return P.describe(long, ["resolution"])


def approx_feature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 99th percentile per resolution and feature."""
    long = P.long_form(history(spark, root), ["resolution"], FEATURES)
    return P.approx_quantiles(long, ["resolution"])


def correlation_matrix(spark: SparkSession, root: str, resolution: str | None = None) -> DataFrame:
    """Pearson correlation of the 66 feature pairs, flagging |r| > 0.95."""
    df = history(spark, root)
    if resolution is not None:
        df = df.where(F.col("resolution") == resolution)
    return P.correlation_pairs(df, FEATURES)


def box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot statistics of each market feature by resolution and class."""
    long = P.long_form(history(spark, root), ["resolution", "gt"], MARKET_FEATURES)
    return P.box_stats(long, ["resolution", "gt"])


def histogram(spark: SparkSession, root: str) -> DataFrame:
    """Fifty shared equal-width bins per market feature, counted per resolution and class."""
    long = P.long_form(history(spark, root), ["resolution", "gt"], MARKET_FEATURES)
    return P.histogram(long, ["resolution", "gt"])


def density(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of each market feature for pump and normal rows."""
    long = P.long_form(history(spark, root), ["gt"], MARKET_FEATURES)
    return P.density(long, ["gt"])


def top_pumped(spark: SparkSession, root: str, k: int = 15) -> DataFrame:
    """Symbols with the most pump rows; every resolution and repeat counts."""
    counts = history(spark, root).where(F.col("gt") == 1).groupBy("symbol").agg(F.count(F.lit(1)).alias("pumps"))
    return P.top_k(counts, "symbol", "pumps", k)


def top_symbols(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Symbols with the most feature rows."""
    counts = history(spark, root).groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))
    return P.top_k(counts, "symbol", "rows", k)


def split_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Train before 2020-05-29 UTC, test from it."""
    return SA.split_by_date(history(spark, root)).select(*ROW_IDS, "split")


def split_by_position(spark: SparkSession, root: str) -> DataFrame:
    """The earliest 80 percent of each resolution's rows train."""
    return SA.split_by_position(history(spark, root)).select(*ROW_IDS, "split")


def stratified_split(spark: SparkSession, root: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Seeded holdout with exact per-class test counts."""
    return SA.stratified_split(history(spark, root), test_size, seed).select(*ROW_IDS, "split")


def stratified_folds(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Unshuffled class-stratified fold numbers."""
    return SA.stratified_folds(history(spark, root), k).select(*ROW_IDS, "fold")


def standardized(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``finite``-cleaned rows with ``z``, and the means and scales fitted on training rows."""
    cleaned = SA.clean(df, "finite")
    train = cleaned.where(SA.is_training(F.col("date")))
    fitted = SA.fit_standardizer(train, ["resolution"])
    return SA.apply_standardizer(cleaned, fitted, ["resolution"]), fitted


def standardize(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The twelve features scaled by training-row means and population deviations per resolution."""
    scaled, fitted = standardized(history(spark, root))
    out = out or run_folder(spark, "standardize")
    fitted.write.mode("overwrite").parquet(f"{out}/scaler")
    return scaled.select(*ROW_IDS, "z")


def class_weights(spark: SparkSession, root: str) -> DataFrame:
    """Balanced and ratio class weights from training rows per resolution."""
    train = history(spark, root).where(SA.is_training(F.col("date")))
    return SA.class_weights(train).select("resolution", "gt", "n", "balanced", "ratio")


def smote(spark: SparkSession, root: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Training rows of each resolution plus synthetic pump rows until the classes balance."""
    scaled, _ = standardized(history(spark, root))
    train = scaled.where(SA.is_training(F.col("date")))
    return SA.smote(train, ["resolution"], k, seed).select("resolution", "gt", "synthetic", "z")


def pca_by_variance(spark: SparkSession, root: str, keep: float = 0.95, out: str | None = None) -> DataFrame:
    """Per resolution, the fewest principal components explaining ``keep`` of training variance.

    The projected train and test rows are written beside the result.
    """
    from surgeline.models.reduction import components_for_variance, project

    scaled, _ = standardized(history(spark, root))
    out = out or run_folder(spark, "pca_by_variance")
    rows = []
    for res in [r.resolution for r in scaled.select("resolution").distinct().orderBy("resolution").collect()]:
        part = scaled.where(F.col("resolution") == res)
        train = part.where(SA.is_training(F.col("date")))
        if train.isEmpty():
            continue
        k, explained, model = components_for_variance(train, keep)
        projected = project(part, train, model, k)
        split = F.when(SA.is_training(F.col("date")), F.lit("train")).otherwise(F.lit("test"))
        projected.select(*ROW_IDS, split.alias("split"), "pc").write.mode("overwrite").parquet(
            f"{out}/projected/resolution={res}"
        )
        rows.append((res, k, float(explained), len(FEATURES)))
    return spark.createDataFrame(rows, "resolution string, k int, explained double, total int")
