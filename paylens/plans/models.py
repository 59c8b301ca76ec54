"""Salary and seniority models of the advert and survey studies.

Training runs on Spark ML: the feature table is one vector column, the split
is a hash of the advert id (independent of partitioning), and fitted models are
saved with Spark ML persistence next to their feature names.  Boosted trees use
half the nominal learning rate: Spark fits each tree to the gradient of the
squared error, which is twice the residual.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from paylens.domain import TITLE_TO_OCC
from paylens.functions import columns as C
from paylens.ml import evaluate as EV
from paylens.ml import features as FT
from paylens.ml import treeshap as TS
from paylens.plans import survey as SV
from paylens.plans.postings import SALARY, add_posting_fields, load_enriched, load_postings
from paylens.sources.tables import StageStore, input_state, read_table

SEED = 42
# Partitions of the rows that a model is fitted on, at least, and rows from which on more are made.
LEAST_FITTING_PARTS = 8
FITTING_PART_ROWS = 600_000
FOREST_TREES = 100
FOREST_DEPTH = 10
BOOSTED_TREES = 100
BOOSTED_DEPTH = 6
BOOSTED_RATE = 0.3
TUNED_DEPTHS = (4, 6)
TUNED_RATES = (0.1, 0.3)
TUNING_FOLDS = 3
# Rows that a task of a tuning fit takes before another one is made.
TUNING_PART_ROWS = 100_000
SURVEY_TREES = 300
SURVEY_RATE = 0.05
SURVEY_SAMPLING = 0.8
SENIORITY_CLASSES = ("Junior", "Mid", "Senior")
# What the advert models take from an enriched advert.
MODEL_COLUMNS = ("job_id", SALARY, "job_title_short", "job_country", "seniority", "skills_list",
                 *FT.PostingVocabulary.FLAGS)


def boosted(trees: int = BOOSTED_TREES, depth: int = BOOSTED_DEPTH, rate: float = BOOSTED_RATE,
            sampling: float = 1.0, feature_share: str = "all") -> GBTRegressor:
    return GBTRegressor(maxIter=trees, maxDepth=depth, stepSize=rate / 2, subsamplingRate=sampling,
                        featureSubsetStrategy=feature_share, seed=SEED, maxBins=32)


def spread_for_fitting(df: DataFrame, key: str) -> DataFrame:
    """The rows dealt by ``key`` to a number of partitions that follows from their number, in a fixed order.

    Sampling in forests and boosting depends on how rows are dealt, so the same rows give the same model
    on any cluster. A fit runs thousands of short jobs over these partitions, and each of their tasks reports
    to the driver: so a partition takes many rows before another one is made.
    """
    return df.repartition(max(LEAST_FITTING_PARTS, df.count() // FITTING_PART_ROWS), key).sortWithinPartitions(key)


@dataclass
class PostingData:
    vocab: FT.PostingVocabulary
    train: DataFrame
    test: DataFrame
    rows: DataFrame | None = None

    def release(self) -> None:
        """Give back the memory of the stored rows."""
        if self.rows is not None:
            self.rows.unpersist()


def posting_data(spark: SparkSession, data_dir: str) -> PostingData:
    """The encoded adverts, stored for fitting.

    The vocabulary and the encoding pass over the cleaned adverts several times, so these are stored until then.
    """
    enriched = load_enriched(spark, data_dir).select(*MODEL_COLUMNS).persist()
    vocab = FT.fit_posting_vocabulary(enriched)
    encoded = FT.encode_postings(enriched, vocab).withColumn("is_test", FT.split_flag(F.col("job_id"), SEED))
    encoded = spread_for_fitting(encoded, "job_id").persist()
    encoded.count()
    enriched.unpersist()
    return PostingData(vocab, encoded.where(~F.col("is_test")), encoded.where(F.col("is_test")), encoded)


def fit_regressors(data: PostingData) -> dict:
    """The three fitted regressors. They are fitted side by side, as the boosted one's many short jobs leave cores idle."""
    data.train.count()  # stores the rows before three fits ask for them
    regressors = {
        "linear": LinearRegression(regParam=0.0, elasticNetParam=0.0),
        "random_forest": RandomForestRegressor(numTrees=FOREST_TREES, maxDepth=FOREST_DEPTH,
                                               featureSubsetStrategy="all", seed=SEED),
        "boosted": boosted(),
    }
    with ThreadPoolExecutor(len(regressors)) as pool:
        fits = {name: pool.submit(inheritable_thread_target(data.train.sparkSession)(regressor.fit), data.train)
                for name, regressor in regressors.items()}
        return {name: fit.result() for name, fit in fits.items()}


def compare_models(data: PostingData, models: dict) -> tuple[DataFrame, str]:
    """Test metrics per model and the name of the best by r2."""
    spark = data.train.sparkSession
    n_train = data.train.count()
    rows = []
    for name, model in models.items():
        m = EV.regression_metrics(model.transform(data.test)).collect()[0]
        rows.append((name, n_train, m["n"], m["rmse"], m["mae"], m["r2"]))
    best = max(rows, key=lambda r: float("-inf") if r[5] is None else r[5])[0]
    table = spark.createDataFrame(
        [(*r, r[0] == best) for r in rows],
        "model string, n_train bigint, n_test bigint, rmse double, mae double, r2 double, is_best boolean")
    return table, best


def tune_boosted(data: PostingData, trees: int = BOOSTED_TREES) -> DataFrame:
    """Cross-validated error of the boosted model per tree depth and learning rate, over the training rows.

    A row's fold is a hash of its advert id, so every pair sees the same folds. The best pair (ties: the
    smaller depth, then the smaller rate) and the default pair are fitted on all training rows and measured
    on the test rows. All fits but that of the best pair run side by side, as each leaves cores idle.
    """
    pairs = [(depth, rate) for depth in sorted(TUNED_DEPTHS) for rate in sorted(TUNED_RATES)]
    default = (BOOSTED_DEPTH, BOOSTED_RATE)
    fold = F.pmod(F.xxhash64(F.lit("fold"), "job_id", F.lit(SEED)), F.lit(TUNING_FOLDS))
    # Boosting without sampling gives the same trees however rows are dealt, and short jobs end sooner with few tasks.
    train = data.train.coalesce(1 + data.train.count() // TUNING_PART_ROWS)
    rmse = RegressionEvaluator(metricName="rmse")

    def fold_error(pair: tuple[int, float], held_out: int) -> float:
        model = boosted(trees, *pair).fit(train.where(fold != held_out))
        return rmse.evaluate(model.transform(train.where(fold == held_out)))

    side_by_side = inheritable_thread_target(train.sparkSession)
    with ThreadPoolExecutor(len(pairs) * TUNING_FOLDS + 1) as pool:
        whole = pool.submit(side_by_side(boosted(trees, *default).fit), train)
        found = [[pool.submit(side_by_side(fold_error), pair, k) for k in range(TUNING_FOLDS)] for pair in pairs]
        errors = [sum(error.result() for error in folds) / TUNING_FOLDS for folds in found]
        fitted = {default: whole.result()}
    best = min(zip(errors, pairs))[1]
    if best != default:
        fitted[best] = boosted(trees, *best).fit(train)
    tested = {pair: EV.regression_metrics(m.transform(data.test)).first() for pair, m in fitted.items()}
    rows = [
        (*pair, error, pair == best, *((tested[pair].rmse, tested[pair].r2) if pair in tested else (None, None)))
        for error, pair in zip(errors, pairs)
    ]
    return data.train.sparkSession.createDataFrame(
        rows, "max_depth int, learning_rate double, cv_rmse double, is_best boolean, test_rmse double, test_r2 double")


def importance_table(spark: SparkSession, names: list[str], models: dict, k: int = 20) -> DataFrame:
    """Top-k normalised importances per tree model, ties by feature ascending."""
    rows = []
    for name, model in models.items():
        imp = model.featureImportances.toArray()
        total = float(imp.sum()) or 1.0
        ranked = sorted(zip(names, (float(v) / total for v in imp)), key=lambda t: (-t[1], t[0]))[:k]
        rows += [(name, i + 1, f, v) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "model string, rank int, feature string, importance double")


# ---------------------------------------------------------------------------
# Saved advert model
# ---------------------------------------------------------------------------

MODEL_NAME = "save_salary_model"
MODEL_INPUTS = ["postings", "wage_benchmark"]


@dataclass
class SavedModel:
    path: str
    model: GBTRegressionModel
    names: list[str]
    vocab: FT.PostingVocabulary
    rmse: float
    r2: float


def save_salary_model(spark: SparkSession, data_dir: str) -> SavedModel:
    """Fit the boosted model on the training split and save it with its vocabulary and test error."""
    data = posting_data(spark, data_dir)
    model = boosted().fit(data.train)
    m = EV.regression_metrics(model.transform(data.test)).collect()[0]
    return persist_salary_model(spark, StageStore(spark).path(MODEL_NAME), model, data.vocab, m["rmse"], m["r2"],
                                input_state(spark, data_dir, MODEL_INPUTS))


def persist_salary_model(spark: SparkSession, path: str, model: GBTRegressionModel, vocab: FT.PostingVocabulary,
                         rmse: float, r2: float, inputs: str) -> SavedModel:
    """Write the model, its feature table, the vocabulary with the test error and the state of its input into ``path``."""
    model.write().save(f"{path}/model")
    vocab.table(spark).coalesce(1).write.parquet(f"{path}/features")
    meta = spark.createDataFrame(
        [(list(vocab.titles), list(vocab.countries), list(vocab.levels), list(vocab.skills), rmse, r2, inputs)],
        "titles array<string>, countries array<string>, levels array<string>, skills array<string>, "
        "rmse double, r2 double, inputs string")
    meta.coalesce(1).write.json(f"{path}/meta")
    StageStore(spark).mark_complete(path)
    return SavedModel(path, model, vocab.names(), vocab, rmse, r2)


def load_salary_model(spark: SparkSession, data_dir: str) -> SavedModel:
    """The newest model saved for just these input files, fitting and saving one first if there is none."""
    inputs = input_state(spark, data_dir, MODEL_INPUTS)
    for path in StageStore(spark).runs(MODEL_NAME):
        meta = spark.read.json(f"{path}/meta").collect()[0].asDict()
        if meta.get("inputs") == inputs:
            break
    else:
        return save_salary_model(spark, data_dir)
    vocab = FT.PostingVocabulary(tuple(meta["titles"]), tuple(meta["countries"]), tuple(meta["levels"]),
                                 tuple(meta["skills"]))
    return SavedModel(path, GBTRegressionModel.load(f"{path}/model"), vocab.names(), vocab, meta["rmse"], meta["r2"])


def predict_ranges(saved: SavedModel, profiles: DataFrame, n_drivers: int = 3) -> DataFrame:
    """Prediction, range of one RMSE and the top drivers per request profile."""
    vocab = saved.vocab
    prof = profiles.select(
        "request_id", "job_title_short", "job_country", "seniority",
        F.col("remote").alias("job_work_from_home"), F.lit(False).alias("job_no_degree_mention"),
        F.col("skills").alias("skills_list"),
    )
    imp = saved.model.featureImportances.toArray()
    ranked = [saved.names[i] for i in sorted(range(len(saved.names)), key=lambda i: (-float(imp[i]), i))]
    encoded = vocab.encode(vocab.encode(prof, profile=True), "__ranked", profile=True, names=ranked)
    scored = saved.model.transform(encoded)
    names = F.from_json(F.lit(json.dumps(ranked)), "array<string>")
    set_names = F.array_compact(F.transform(vector_to_array("__ranked"), lambda flag, i: F.when(flag > 0, F.get(names, i))))
    any_set = F.size(set_names) > 0
    pred = F.when(any_set, F.col("prediction"))
    return scored.select(
        "request_id", pred.alias("prediction"),
        F.when(any_set, F.greatest(pred - F.lit(saved.rmse), F.lit(0.0))).alias("low"),
        (pred + F.lit(saved.rmse)).alias("high"),
        F.slice(set_names, 1, n_drivers).alias("drivers"),
    )


def impute_salaries(saved: SavedModel, postings: DataFrame) -> DataFrame:
    """Estimated yearly pay of every advert that names none, with a range of one test error.

    Adverts are encoded like those the model was fitted on: a country outside its list counts as ``Other``,
    and titles and skills that it does not know set nothing. Repeated adverts stay.
    """
    unpaid = add_posting_fields(postings.where(F.col(SALARY).isNull()))
    encoded = saved.vocab.encode(unpaid).select("job_id", "job_title_short", "job_country", "seniority", "features")
    pay = F.col("prediction")
    return saved.model.transform(encoded).select(
        "job_id", "job_title_short", "job_country", "seniority", pay.alias("imputed_salary"),
        F.greatest(pay - saved.rmse, F.lit(0.0)).alias("low"), (pay + saved.rmse).alias("high"),
    )


def explain_predictions(saved: SavedModel, profiles: DataFrame, n_drivers: int = 3) -> DataFrame:
    """One row per request and feature that its profile sets: a readable label and its rank by importance."""
    drivers = predict_ranges(saved, profiles, n_drivers=len(saved.names))
    ranked = drivers.select("request_id", F.posexplode("drivers").alias("__place", "feature"))
    labels = {name: C.feature_label(name, TITLES) for name in saved.names}
    return ranked.select(
        "request_id", "feature", C.map_values("feature", labels).alias("label"),
        (F.col("__place") + 1).cast("int").alias("rank"), (F.col("__place") < n_drivers).alias("is_driver"),
    )


TITLES = tuple(TITLE_TO_OCC)


def scenario_grid(saved: SavedModel, country: str = "United States") -> DataFrame:
    """Predictions per title as Senior and Junior on-site and as Mid remote and on-site."""
    session = SparkSession.getActiveSession()
    scenarios = [("senior", "Senior", False), ("junior", "Junior", False), ("mid_remote", "Mid", True),
                 ("mid_onsite", "Mid", False)]
    rows = [(i * 4 + j, t, country, lvl, remote, [])
            for i, t in enumerate(TITLES) for j, (_, lvl, remote) in enumerate(scenarios)]
    profiles = session.createDataFrame(rows, "request_id bigint, job_title_short string, job_country string, "
                                             "seniority string, remote boolean, skills array<string>")
    tagged = profiles.withColumn("__scenario", F.element_at(
        F.array(*[F.lit(s[0]) for s in scenarios]), (F.col("request_id") % 4 + 1).cast("int")))
    scored = predict_ranges(saved, profiles).join(tagged.select("request_id", "job_title_short", "__scenario"),
                                                   "request_id")
    wide = scored.groupBy("job_title_short").pivot("__scenario", [s[0] for s in scenarios]).agg(
        F.first("prediction"))
    return wide.select(
        "job_title_short", "senior", "junior", "mid_remote", "mid_onsite",
        (F.col("senior") - F.col("junior")).alias("senior_minus_junior"),
        (F.col("mid_remote") - F.col("mid_onsite")).alias("remote_minus_onsite"),
    )


# ---------------------------------------------------------------------------
# Seniority classifier
# ---------------------------------------------------------------------------


def seniority_scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out adverts scored by a 100-tree forest classifier of seniority (stratified 80/20)."""
    enriched = load_enriched(spark, data_dir).where(F.col("seniority").isNotNull())
    vocab = FT.fit_posting_vocabulary(enriched)
    names = [name for name, kind, _ in vocab.entries() if kind != "seniority"]
    rows = vocab.encode(enriched, names=names).select("job_id", "seniority", "features")
    split = spread_for_fitting(FT.stratified_test_flag(rows, "seniority", F.col("job_id"), SEED), "job_id").persist()
    indexer = StringIndexer(inputCol="seniority", outputCol="label", stringOrderType="alphabetAsc").fit(split)
    train = indexer.transform(split.where(~F.col("is_test")))
    test = indexer.transform(split.where(F.col("is_test")))
    forest = RandomForestClassifier(numTrees=FOREST_TREES, featureSubsetStrategy="sqrt", maxDepth=FOREST_DEPTH,
                                    seed=SEED).fit(train)
    back = IndexToString(inputCol="prediction", outputCol="predicted_name", labels=indexer.labels)
    return back.transform(forest.transform(test)).withColumnRenamed("seniority", "label_name")


# ---------------------------------------------------------------------------
# Survey model
# ---------------------------------------------------------------------------


def survey_model(spark: SparkSession, data_dir: str):
    profiles = SV.load_profiles(spark, data_dir)
    vocab = FT.fit_survey_vocabulary(profiles)
    rows = profiles.select("ResponseId", F.col(SV.PAY).alias("label"), vocab.vector().alias("features"))
    rows = spread_for_fitting(rows.withColumn("is_test", FT.split_flag(F.col("ResponseId"), SEED)), "ResponseId").persist()
    train, test = rows.where(~F.col("is_test")), rows.where(F.col("is_test"))
    model = boosted(SURVEY_TREES, BOOSTED_DEPTH, SURVEY_RATE, SURVEY_SAMPLING, str(SURVEY_SAMPLING)).fit(train)
    return vocab, model, train, test


# ---------------------------------------------------------------------------
# Queries over a data folder
# ---------------------------------------------------------------------------


def posting_feature_vocabulary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.fit_posting_vocabulary(load_enriched(spark, data_dir)).table(spark)


def feature_table(enriched: DataFrame, vocab: FT.PostingVocabulary) -> DataFrame:
    """job_id, the salary and ``features``: one 0/1 value per vocabulary feature, in vocabulary order.

    One array column rather than a column per feature: feature names come from
    data values (titles may differ only in letter case), and Spark column
    names are case-insensitive.
    """
    return vocab.encode(enriched).select("job_id", "salary_year_avg", vector_to_array("features").alias("features"))


def encode_posting_features_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The advert feature table, stored next to its vocabulary; returns the stored table."""
    enriched = load_enriched(spark, data_dir)
    vocab = FT.fit_posting_vocabulary(enriched)
    store = StageStore(spark)
    store.write("feature_names", vocab.table(spark).coalesce(1))
    return store.write_read("features", feature_table(enriched, vocab))


def posting_salary_models_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the three regressors, store their test metrics and the best model's test predictions."""
    data = posting_data(spark, data_dir)
    models = fit_regressors(data)
    table, best = compare_models(data, models)
    store = StageStore(spark)
    store.write("model_comparison", table, fmt="csv")
    best_rows = models[best].transform(data.test).select(
        "job_id", F.col("label").alias("actual"), F.col("prediction").alias("predicted"))
    store.write("best_model_predictions", best_rows, fmt="csv")
    data.release()
    return table


def posting_feature_importance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    data = posting_data(spark, data_dir)
    models = fit_regressors(data)
    out = importance_table(spark, data.vocab.names(),
                           {"random_forest": models["random_forest"], "boosted": models["boosted"]})
    StageStore(spark).write("feature_importance", out, fmt="csv")
    data.release()
    return out


def save_salary_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    saved = save_salary_model(spark, data_dir)
    return spark.createDataFrame([(saved.path, len(saved.names), saved.rmse, saved.r2)],
                                 "model_path string, n_features int, rmse double, r2 double")


def predict_salary_ranges_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return predict_ranges(load_salary_model(spark, data_dir), read_table(spark, data_dir, "pay_profiles"))


def impute_missing_salaries_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the adverts without a salary probably pay, by the saved advert model."""
    return impute_salaries(load_salary_model(spark, data_dir), load_postings(spark, data_dir))


def tune_salary_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tree depth and learning rate suit the boosted advert model best."""
    return tune_boosted(posting_data(spark, data_dir))


def explain_salary_predictions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each request profile gets its prediction: the features it sets, strongest first, in words."""
    return explain_predictions(load_salary_model(spark, data_dir), read_table(spark, data_dir, "pay_profiles"))


def salary_scenario_grid_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return scenario_grid(load_salary_model(spark, data_dir))


def seniority_classifier_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    matrix = EV.confusion_matrix(seniority_scored(spark, data_dir), SENIORITY_CLASSES)
    return EV.classification_report(matrix).drop("__o")


def seniority_confusion_matrix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return EV.confusion_matrix(seniority_scored(spark, data_dir), SENIORITY_CLASSES)


def survey_salary_model_query(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab, model, train, test = survey_model(spark, data_dir)
    store = StageStore(spark)
    model.write().save(store.path("survey_salary_model"))
    m = EV.regression_metrics(model.transform(test)).collect()[0]
    return spark.createDataFrame([(train.count(), m["n"], m["rmse"], m["mae"], m["r2"])],
                                 "n_train bigint, n_test bigint, rmse double, mae double, r2 double")


def survey_model_importance_query(spark: SparkSession, data_dir: str) -> DataFrame:
    vocab, model, _, _ = survey_model(spark, data_dir)
    table = importance_table(spark, vocab.names(), {"boosted": model})
    return table.select("rank", "feature", "importance")


def posting_attributions_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute tree-path attribution per feature of the boosted advert model over every advert row."""
    data = posting_data(spark, data_dir)
    model = boosted().fit(data.train)
    paths = TS.ensemble_paths(spark, model, StageStore(spark).path("posting_attribution_model"))
    rows = data.train.unionByName(data.test)
    return TS.mean_abs_attributions(rows, "features", data.vocab.names(), paths)
