"""Jobs that fit, save, reload and apply the pump detectors, and evaluate the training recipes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surgeline.functions.scalars import clock_features, risk_tier
from surgeline.models import pipeline as MP
from surgeline.models import training as T
from surgeline.operators import bars as B
from surgeline.operators import features as FE
from surgeline.operators import metrics as M
from surgeline.operators import sampling as SA
from surgeline.operators import signals as S
from surgeline.operators.profiles import LIVE
from surgeline.schemas import FEATURES, MARKET_FEATURES, RESOLUTIONS
from surgeline.session import run_folder, use_utc
from surgeline.sources import feature_history as FH
from surgeline.sources.tables import read_table
from surgeline.plans.replay_jobs import replay_feature_rows
from surgeline.plans.trade_jobs import symbol_trades

# Replay and live detectors: (resolution, bucket seconds, long-window rows).
SCORED_RESOLUTIONS = (("5s", 5, 700), ("25s", 25, 900))


def detector_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct feature rows whose thirteen detector inputs are all finite."""
    use_utc(spark)
    return T.finite_rows(FH.read_history(spark, root).dropDuplicates(), T.DETECTOR_INPUTS)


def detector_path(model_root: str, resolution: str) -> str:
    return f"{model_root}/detector_{resolution}"


def fit_detectors(spark: SparkSession, root: str, model_root: str) -> DataFrame:
    """Fits (or reuses) one scaled forest per resolution on an 80/20 stratified split and returns
    the split rows. Held-out rows never reach the scaler or the forest."""
    split = SA.stratified_split(detector_rows(spark, root), test_size=0.2, seed=42).cache()
    for res in RESOLUTIONS:
        train = split.where((F.col("resolution") == res) & (F.col("split") == "train"))
        if train.isEmpty():
            continue
        T.train_or_load(
            spark, detector_path(model_root, res), train, T.DETECTOR_INPUTS, MP.classifier("forest", **T.DETECTOR_FOREST)
        )
    return split


def saved_detectors(spark: SparkSession, model_root: str) -> dict:
    return {
        res: MP.load(detector_path(model_root, res))
        for res in RESOLUTIONS
        if MP.path_exists(spark, detector_path(model_root, res))
    }


def train_detector_models(spark: SparkSession, root: str, model_root: str | None = None) -> DataFrame:
    """Fit, save and evaluate one scaled pump forest per resolution.

    Per resolution: sizes of the seeded 80/20 class-preserving split, held-out positives, and
    the pump class's precision, recall and F1 at probability > 0.5.
    """
    model_root = model_root or run_folder(spark, "detectors")
    split = fit_detectors(spark, root, model_root)
    models = saved_detectors(spark, model_root)
    scored = [
        MP.pump_probability(model, split.where((F.col("resolution") == res) & (F.col("split") == "test")))
        for res, model in models.items()
    ]
    sizes = split.groupBy("resolution").agg(
        F.count_if(F.col("split") == "train").alias("n_train"), F.count_if(F.col("split") == "test").alias("n_test")
    )
    if not scored:
        return sizes.select("resolution", "n_train", "n_test").withColumns(
            {"test_positives": F.lit(0).cast("bigint"), "precision": F.lit(0.0), "recall": F.lit(0.0), "f1": F.lit(0.0)}
        )
    union = scored[0]
    for s in scored[1:]:
        union = union.unionByName(s)
    metrics = T.evaluate(union, ["resolution"])
    return sizes.join(metrics, "resolution", "left").select(
        "resolution",
        "n_train",
        "n_test",
        F.coalesce("test_positives", F.lit(0).cast("bigint")).alias("test_positives"),
        F.coalesce("precision", F.lit(0.0)).alias("precision"),
        F.coalesce("recall", F.lit(0.0)).alias("recall"),
        F.coalesce("f1", F.lit(0.0)).alias("f1"),
    )


def cross_validated_forest(spark: SparkSession, root: str, resolution: str = "5s") -> DataFrame:
    """Pooled out-of-fold metrics of a 200-tree, depth-5 forest under five unshuffled stratified folds."""
    use_utc(spark)
    rows = T.finite_rows(FH.read_history(spark, root).dropDuplicates(), FEATURES).where(
        F.col("resolution") == resolution
    )
    folds = SA.stratified_folds(rows, k=5).cache()
    out = []
    for i in range(5):
        train = folds.where(F.col("fold") != i)
        if train.isEmpty():
            continue
        est = MP.classifier("forest", seed=1, numTrees=200, maxDepth=5)
        model = MP.fit_detector(train, FEATURES, est, scaled=False)
        out.append(MP.pump_probability(model, folds.where(F.col("fold") == i)))
    pooled = out[0]
    for o in out[1:]:
        pooled = pooled.unionByName(o)
    counts = M.confusion_counts(pooled.withColumn("_p", F.col("predicted").cast("double")), ["resolution"], "_p", "gt", 0.5)
    metrics = M.binary_metrics(counts, ["resolution"])
    sizes = counts.select("resolution", (F.col("tp") + F.col("fp") + F.col("tn") + F.col("fn")).alias("n"),
                          (F.col("tp") + F.col("fn")).alias("positives"))
    return sizes.join(metrics, "resolution").select("resolution", "n", "positives", "accuracy", "precision", "recall", "f1")


def date_split_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Distinct rows cleaned to finite inputs, split at the 2020-05-29 cutoff."""
    use_utc(spark)
    rows = SA.clean(FH.read_history(spark, root).dropDuplicates(), "finite")
    train = rows.where(SA.is_training(F.col("date")))
    test = rows.where(~SA.is_training(F.col("date")))
    return train, test


def _date_split_report(model, test: DataFrame) -> DataFrame:
    scored = MP.pump_probability(model, test)
    return T.evaluate(scored, ["resolution"]).select("resolution", "test_positives", "precision", "recall", "f1")


def train_logistic(spark: SparkSession, root: str, c: float = 0.1, max_iter: int = 5000) -> DataFrame:
    """Balanced L2 logistic regression on inputs standardized per resolution, C = 0.1."""
    train, test = date_split_rows(spark, root)
    train = T.with_weights(train, "balanced").cache()
    total_weight = train.agg(F.sum("weight")).first()[0] or 1.0
    est = MP.classifier(
        "logistic", weight_col="weight", maxIter=max_iter, regParam=1.0 / (c * total_weight), elasticNetParam=0.0,
        standardization=False, tol=1e-9,
    )
    model = MP.fit_detector(train, T.DETECTOR_INPUTS, est, scaled=True, scale_by="resolution")
    return _date_split_report(model, test)


def fit_forest(train: DataFrame):
    """A forest of 100 trees on balanced rows, depth at most 15, at least 5 rows per leaf."""
    est = MP.classifier("forest", weight_col="weight", numTrees=100, maxDepth=15, minInstancesPerNode=5,
                        featureSubsetStrategy="sqrt", maxBins=64)
    return MP.fit_detector(T.with_weights(train, "balanced"), T.DETECTOR_INPUTS, est, scaled=False)


def train_forest(spark: SparkSession, root: str) -> DataFrame:
    """The balanced forest of :func:`fit_forest`, evaluated on rows after the training cutoff."""
    train, test = date_split_rows(spark, root)
    return _date_split_report(fit_forest(train), test)


def train_boosted(spark: SparkSession, root: str, model_root: str | None = None) -> DataFrame:
    """Boosted trees (200 rounds, rate 0.1, depth 6, log loss) with positives weighted by the
    negative/positive ratio; saved with its input list and feature profile."""
    train, test = date_split_rows(spark, root)
    train = T.with_weights(train, "ratio")
    est = MP.classifier("boosted", weight_col="weight", maxIter=200, stepSize=0.1, maxDepth=6, maxBins=64)
    model = MP.fit_detector(train, T.DETECTOR_INPUTS, est, scaled=False)
    model_root = model_root or run_folder(spark, "boosted")
    MP.save(model, f"{model_root}/model")
    spark.createDataFrame(
        [(",".join(T.DETECTOR_INPUTS), "offline", 3)], "inputs string, feature_profile string, decimals int"
    ).write.mode("overwrite").json(f"{model_root}/profile")
    return _date_split_report(model, test)


def score_features(spark: SparkSession, root: str, model_root: str | None = None, threshold: float = 0.5) -> DataFrame:
    """Pump probability and class of every stored feature row from its resolution's saved detector."""
    model_root = model_root or run_folder(spark, "detectors")
    fit_detectors(spark, root, model_root)
    models = saved_detectors(spark, model_root)
    rows = FH.read_history(spark, root)
    missing = [r.resolution for r in rows.select("resolution").distinct().collect() if r.resolution not in models]
    if missing:
        raise RuntimeError(f"no saved detector for resolution(s) {sorted(missing)}")
    parts = [MP.pump_probability(m, rows.where(F.col("resolution") == res), threshold) for res, m in models.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("pump_index", "resolution", "date", "gt", "prob", "predicted")


def save_load_models(spark: SparkSession, root: str, model_root: str | None = None) -> DataFrame:
    """Fits, saves and reloads each resolution's detector and compares in-memory and reloaded scores.

    One row per resolution: the saved path, its stages, rows scored and the largest absolute
    probability difference (0 when persistence is exact).
    """
    model_root = model_root or run_folder(spark, "save_load")
    split = SA.stratified_split(detector_rows(spark, root), test_size=0.2, seed=42).cache()
    out = []
    for res in RESOLUTIONS:
        train = split.where((F.col("resolution") == res) & (F.col("split") == "train"))
        if train.isEmpty():
            continue
        fitted = MP.fit_detector(train, T.DETECTOR_INPUTS, MP.classifier("forest", **T.DETECTOR_FOREST))
        path = detector_path(model_root, res)
        MP.save(fitted, path)
        reloaded = MP.load(path)
        rows = split.where(F.col("resolution") == res)
        a = MP.pump_probability(fitted, rows).select("pump_index", "date", F.col("prob").alias("a"))
        b = MP.pump_probability(reloaded, rows).select("pump_index", "date", F.col("prob").alias("b"))
        diff = a.join(b, ["pump_index", "date"]).agg(F.count(F.lit(1)).alias("rows_scored"),
                                                      F.max(F.abs(F.col("a") - F.col("b"))).alias("max_abs_diff"))
        stages = ",".join(type(s).__name__ for s in reloaded.stages)
        out.append(diff.select(F.lit(res).alias("resolution"), F.lit(path).alias("model_path"),
                               F.lit(stages).alias("stages"), "rows_scored", "max_abs_diff"))
    result = out[0]
    for o in out[1:]:
        result = result.unionByName(o)
    return result


def _scored(models: dict, res: str, rows: DataFrame) -> DataFrame:
    if res not in models:
        raise RuntimeError(f"no saved detector for resolution {res}")
    return MP.pump_probability(models[res], rows)


def score_replay_files(spark: SparkSession, root: str, model_root: str | None = None) -> DataFrame:
    """Pump probability and risk tier of every bucket of every replay file at 5 s and 25 s.

    Without a saved detector for a resolution, its probabilities are 0.
    """
    use_utc(spark)
    model_root = model_root or run_folder(spark, "detectors")
    fit_detectors(spark, root, model_root)
    models = saved_detectors(spark, model_root)
    lines = read_table(spark, root, "replay_lines")
    parts = []
    for res, seconds, n in SCORED_RESOLUTIONS:
        feats = replay_feature_rows(lines, seconds, n).withColumns(
            {"pump_index": F.lit(0), "resolution": F.lit(res)}
        )
        scored = _scored(models, res, feats) if res in models else feats.withColumn("prob", F.lit(0.0))
        parts.append(scored.select("file_name", "resolution", "date", "prob"))
    out = parts[0].unionByName(parts[1])
    return out.select("file_name", "resolution", "date", F.col("prob").alias("prediction_prob"),
                      risk_tier(F.col("prob")).alias("tier"))


def live_feature_rows(trades: DataFrame) -> DataFrame:
    """Live-profile features of each symbol's newest bucket at every detector resolution."""
    buys = trades.where(F.col("side") == "buy")
    clock = trades.groupBy("symbol").agg(F.max("time").alias("_latest"))
    parts = []
    finest = min(seconds for _, seconds, _ in SCORED_RESOLUTIONS)
    base = B.buy_bars(buys, ["symbol"], finest)
    for res, seconds, n in SCORED_RESOLUTIONS:
        bars = base if seconds == finest else B.roll_up(base, ["symbol"], seconds)
        feats = FE.latest_features(bars, ["symbol"], LIVE.at(seconds, n))
        parts.append(feats.withColumn("resolution", F.lit(res)))
    feats = parts[0].unionByName(parts[1]).join(clock, "symbol", "left")
    return feats.withColumns(clock_features(F.col("_latest"))).drop("_latest")


def detection_statuses(trades: DataFrame, models: dict) -> DataFrame:
    """First applicable status per symbol and detector: bearish, low buy pressure, warming up,
    no features, pump or normal; ``prob`` only for scored rows."""
    horizon = S.trailing_slice(trades)
    gate = S.market_gate(S.bearish_trend(horizon), S.buy_pressure(horizon))
    warm = S.warmup_progress(horizon).select("symbol", "resolution", "ready")
    feats = live_feature_rows(trades).withColumn("pump_index", F.lit(0))
    complete = F.lit(True)
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull()
    scored_parts = [
        _scored(models, res, feats.where((F.col("resolution") == res) & complete))
        .select("symbol", "resolution", "prob")
        for res, _, _ in SCORED_RESOLUTIONS
    ]
    scores = scored_parts[0].unionByName(scored_parts[1])
    base = warm.join(gate.select("symbol", "gate"), "symbol", "left").join(scores, ["symbol", "resolution"], "left")
    status = (
        F.when(F.col("gate") == "bearish", F.lit("bearish"))
        .when(F.col("gate") == "low_buy_pressure", F.lit("low_buy_pressure"))
        .when(~F.col("ready"), F.lit("warming_up"))
        .when(F.col("prob").isNull(), F.lit("no_features"))
        .when(F.col("prob") > 0.5, F.lit("pump"))
        .otherwise(F.lit("normal"))
    )
    return base.select(
        "symbol", "resolution", status.alias("status"),
        F.when(status.isin("pump", "normal"), F.col("prob")).alias("prob"),
    )


def detection_status(spark: SparkSession, root: str, model_root: str | None = None) -> DataFrame:
    """Per symbol and detector (5 s and 25 s), the first applicable detection status."""
    model_root = model_root or run_folder(spark, "detectors")
    fit_detectors(spark, root, model_root)
    return detection_statuses(symbol_trades(spark, root), saved_detectors(spark, model_root))


