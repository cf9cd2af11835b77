"""Model jobs: attrition and promotion forests, Shapley explanations, regional clusters.

Fitted models are saved below the shared folder for each version of their
input, so a scoring job reuses the model its training job saved, and a new extract gets a new one.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import ForestParams
from ..operators import cleaning as cl
from ..operators import ml
from ..operators import profiling as pf
from ..operators import scores as sc
from ..sources.tables import HR_RECORDS, PROMOTION_REVIEWS, table_path
from ..storage import input_tag, input_version, materialize, output_path, path_exists
from .hr_analytics import eligible_reviews, reviews_with_tenure
from .hr_jobs import HR_CTE, hr_snapshot

PROFILE = {"female_ratio": "z_female_ratio", "avg_level": "z_level", "avg_salary": "z_salary", "avg_age": "z_age"}


def attrition_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current employees with a 0/1 attrition target and their split.

    Cleaning has filled the numbers; a missing department is a category of its own.
    """
    hr = cl.encode_target(hr_snapshot(spark, data_dir))
    return ml.train_test_split(ml.usable(hr, ("tenure_years", "salary")))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded, unstratified 80/20 split of the attrition rows."""
    hr = cl.encode_target(hr_snapshot(spark, data_dir))
    return ml.train_test_split(hr).select("employee_id", "split")


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of a fixed rule (short tenure and a below-expectations rating means leaving)."""
    hr = cl.encode_target(hr_snapshot(spark, data_dir))
    rule = ((F.col("tenure_years") <= 3) & (F.col("performance_score") == "Below Expectations")).cast("int")
    return ml.classification_report(hr.select(F.col("target").alias("label"), F.coalesce(rule, F.lit(0)).alias("prediction")))


def _model_path(spark: SparkSession, name: str, data_dir: str) -> str:
    read = (HR_RECORDS,) if name == "attrition" else (HR_RECORDS, PROMOTION_REVIEWS)
    return output_path(spark, "models", name, input_tag(*(input_version(spark, table_path(data_dir, t)) for t in read)))


def train_attrition(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame]:
    """Fit and save the attrition forest.

    Fitting passes over the rows several times (two indexers, split finding,
    bagging), so the narrow feature rows are written to the shared folder once
    instead of re-deriving the snapshot on every pass.
    """
    rows = attrition_rows(spark, data_dir).select("employee_id", *ml.ATTRITION_FEATURES, "target", "split")
    rows = materialize(ml.spread(rows), "attrition_rows")
    train = rows.where(F.col("split") == "train")
    # Categorical splits need a bin per category (plus one for unseen values).
    categories = max(train.select(c).distinct().count() for c in ("department", "performance_score")) + 1
    params = ForestParams()
    params = replace(params, max_bins=max(params.max_bins, categories))
    model = ml.fit_checked(ml.attrition_pipeline(params), train)
    model.write().overwrite().save(_model_path(spark, "attrition", data_dir))
    return model, rows


def attrition_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the attrition forest on the training split, save it, report it on the test split."""
    model, rows = train_attrition(spark, data_dir)
    scored = model.transform(rows.where(F.col("split") == "test"))
    return ml.classification_report(scored.select(F.col("target").alias("label"), "prediction"))


def saved_attrition(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The attrition forest fitted on this version of the extract, fitted now if there is none yet."""
    path = _model_path(spark, "attrition", data_dir)
    return PipelineModel.load(path) if path_exists(spark, f"{path}/metadata/_SUCCESS") else train_attrition(spark, data_dir)[0]


def score_attrition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current employee with complete features scored as likely to leave or stay."""
    model = saved_attrition(spark, data_dir)
    hr = ml.usable(hr_snapshot(spark, data_dir), ml.ATTRITION_FEATURES)
    scored = ml.positive_probability(model.transform(hr), "p_leave")
    return scored.select(
        "employee_id", "p_leave", F.when(F.col("p_leave") > 0.5, "likely to leave").otherwise("likely to stay").alias("outlook")
    )


def explain_attrition(hr: DataFrame, model: PipelineModel) -> DataFrame:
    """Shapley values of the attrition forest for every row of ``hr``, against all of them.

    Numbers between the same thresholds of the forest are alike to it, as are categories it never saw. What is explained are the
    combinations of these, which are few; employees then look theirs up.
    """
    *encoders, assembler, forest = model.stages
    inputs = assembler.getInputCols()
    points = ml.split_points(forest)
    rows = PipelineModel(stages=encoders).transform(hr)
    alike = {f"_x{i}": F.col(c) if c.startswith("_") else ml.same_side(c, points.get(i, [])) for i, c in enumerate(inputs)}
    rows = rows.select("employee_id", *(x.cast("double").alias(name) for name, x in alike.items()))

    def predict(grid: DataFrame) -> DataFrame:
        named = grid.select("*", *(F.col(x).alias(c) for x, c in zip(alike, inputs)))
        return ml.positive_probability(forest.transform(assembler.transform(named)), "prediction_").drop("prediction").withColumnRenamed("prediction_", "prediction")

    values = materialize(ml.shapley_values(rows, list(alike), predict), "attrition_shapley")
    names = dict(zip(("phi_tenure", "phi_rating", "phi_department", "phi_salary"), alike))
    return rows.join(values, list(alike)).select("employee_id", F.col("prediction").alias("p_leave"), "base", *(F.col(f"phi_{x}").alias(phi) for phi, x in names.items()))


def attrition_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each employee's risk of leaving, split into what tenure, rating, department and salary add to the mean, and the main driver."""
    hr = ml.usable(hr_snapshot(spark, data_dir), ml.ATTRITION_FEATURES)
    explained = explain_attrition(hr, saved_attrition(spark, data_dir))
    # The greatest value wins, and among equal ones the first name.
    ranked = F.array_sort(F.array(*(F.struct((-F.col(f"phi_{name}")).alias("less"), F.lit(name).alias("name")) for name in ("tenure", "rating", "department", "salary"))))
    return explained.withColumn("driver", ranked[0]["name"])


def _pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counted(reviews_with_tenure(spark, data_dir))


def train_promotion(spark: SparkSession, data_dir: str) -> tuple[PipelineModel, DataFrame]:
    """Fit and save the promotion forest on every decided review; also returns the stored reviews."""
    rows = reviews_with_tenure(spark, data_dir).select("cycle", "rating_score", "tenure_years", F.col("eligible").cast("double").alias("eligible"))
    rows = materialize(ml.spread(rows), "promotion_rows")
    model = ml.fit_checked(ml.promotion_pipeline(), rows, min_rows=1)
    model.write().overwrite().save(_model_path(spark, "promotion", data_dir))
    return model, rows


def _counted(rows: DataFrame) -> DataFrame:
    return rows.groupBy("rating_score", "tenure_years").agg(F.count(F.lit(1)).alias("n"))


def promotion_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the promotion forest on rating and tenure only; probability of eligibility per pair."""
    model, rows = train_promotion(spark, data_dir)
    scored = ml.positive_probability(model.transform(_counted(rows)), "p_eligible")
    return scored.select("rating_score", "tenure_years", "n", "p_eligible")


def _rule_parts():
    return F.col("rating_score") >= 4, F.col("tenure_years") > 2


def shapley_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact interventional Shapley values of the promotion rule per distinct rating and tenure."""
    g, h = _rule_parts()
    return ml.rule_shapley(_pairs(spark, data_dir), g, h).select(
        "rating_score", "tenure_years", "n", "prediction", "base", "phi_rating", "phi_tenure"
    )


def feature_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute Shapley contribution per feature, ranked."""
    return ml.feature_impact(shapley_values(spark, data_dir), {"rating_score": "phi_rating", "tenure_years": "phi_tenure"})


def promotion_driver_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """The promotion check: the forest's drivers by Shapley impact, score ratio and tenure lift.

    Rows are ``(section, key, metric, value)``.
    """
    model, rows = train_promotion(spark, data_dir)

    def predict(grid: DataFrame) -> DataFrame:
        return ml.positive_probability(model.transform(grid), "prediction")

    phi = ml.shapley_two(_counted(rows), predict)
    impact = ml.feature_impact(phi, {"rating_score": "phi_rating", "tenure_years": "phi_tenure"}).select(
        F.lit("driver").alias("section"), F.col("feature").alias("key"), F.lit("impact").alias("metric"), F.col("impact").alias("value")
    )
    ratio = sc.promotion_score_ratio(eligible_reviews(spark, data_dir)).select(
        F.lit("score_ratio").alias("section"), F.col("cycle").alias("key"), F.lit("ratio").alias("metric"), F.col("ratio").alias("value")
    )
    lift = sc.promotion_tenure_lift(rows).select(
        F.lit("tenure_lift").alias("section"), F.col("cycle").alias("key"), F.lit("lift").alias("metric"), F.col("lift").alias("value")
    )
    return impact.unionByName(ratio).unionByName(lift)


def region_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.region_profile(hr_snapshot(spark, data_dir))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of the four province profile features, population standard deviation."""
    return ml.standardize(region_profile(spark, data_dir), PROFILE, "state_of_origin")


def region_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provinces in three k-means clusters of their standardised profiles."""
    z = standardize(spark, data_dir)
    return ml.kmeans_fixed_point(z, "state_of_origin", list(PROFILE.values()), k=3, seed=42).select("state_of_origin", "cluster")


def cluster_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cluster: member provinces, unweighted mean female ratio and level, two pieces of advice."""
    prof = region_profile(spark, data_dir)
    clusters = region_clustering(spark, data_dir)
    j = clusters.join(prof, "state_of_origin")
    agg = j.groupBy("cluster").agg(
        F.array_join(F.array_sort(F.collect_list("state_of_origin")), ", ").alias("states"),
        F.avg("female_ratio").alias("female_ratio"),
        F.avg("avg_level").alias("avg_level"),
    )
    return agg.select(
        "cluster", "states", "female_ratio", "avg_level",
        F.when(F.col("female_ratio") > 0.5, "strengthen_leadership").otherwise("revisit_hiring").alias("female_advice"),
        F.when(F.col("avg_level") < 3, "elevation_retention").otherwise("upskilling").alias("level_advice"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_TARGET = """
t AS (SELECT employee_id, CASE exit_status WHEN 'Exited' THEN 1 ELSE 0 END AS label,
             CASE WHEN tenure_years <= 3 AND performance_score = 'Below Expectations' THEN 1 ELSE 0 END AS pred
      FROM hr WHERE exit_status IN ('Exited', 'Active')),
c AS (SELECT count(*) FILTER (WHERE label = 0 AND pred = 0) AS n00, count(*) FILTER (WHERE label = 0 AND pred = 1) AS n01,
             count(*) FILTER (WHERE label = 1 AND pred = 0) AS n10, count(*) FILTER (WHERE label = 1 AND pred = 1) AS n11 FROM t),
m AS (SELECT *, n00 + n01 + n10 + n11 AS tot,
             CASE WHEN n00 + n10 = 0 THEN 0 ELSE n00 / (n00 + n10) END AS p0, CASE WHEN n00 + n01 = 0 THEN 0 ELSE n00 / (n00 + n01) END AS r0,
             CASE WHEN n11 + n01 = 0 THEN 0 ELSE n11 / (n11 + n01) END AS p1, CASE WHEN n11 + n10 = 0 THEN 0 ELSE n11 / (n11 + n10) END AS r1,
             n00 + n01 AS s0, n10 + n11 AS s1 FROM c),
f AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
                CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM m)
"""

CLASSIFICATION_REPORT_SQL = f"""WITH {HR_CTE}, {_TARGET}
SELECT '0' AS label, p0::DOUBLE AS precision, r0::DOUBLE AS recall, f0::DOUBLE AS f1, s0 AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1 FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, CASE WHEN tot = 0 THEN 0 ELSE (n00 + n11) / tot END, tot FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, tot FROM f
UNION ALL SELECT 'weighted avg', CASE WHEN tot = 0 THEN 0 ELSE (p0 * s0 + p1 * s1) / tot END,
                 CASE WHEN tot = 0 THEN 0 ELSE (r0 * s0 + r1 * s1) / tot END, CASE WHEN tot = 0 THEN 0 ELSE (f0 * s0 + f1 * s1) / tot END, tot FROM f
"""

_SHAP = """
j AS (SELECT r.rating_score, h.tenure_years FROM promotion_reviews r JOIN hr h USING (employee_id) WHERE r.eligible IS NOT NULL),
pairs AS (SELECT rating_score, tenure_years, count(*) AS n,
                 (rating_score >= 4)::INTEGER::DOUBLE AS g, (tenure_years > 2)::INTEGER::DOUBLE AS h FROM j GROUP BY ALL),
e AS (SELECT sum(g * h * n) / sum(n) AS base, sum(g * n) / sum(n) AS eg, sum(h * n) / sum(n) AS eh FROM pairs),
shap AS (SELECT rating_score, tenure_years, n, (g * h)::INTEGER AS prediction, base,
                (g * eh - base + g * h - eg * h) / 2 AS phi_rating, (eg * h - base + g * h - g * eh) / 2 AS phi_tenure
         FROM pairs, e)
"""

SHAPLEY_VALUES_SQL = f"WITH {HR_CTE}, {_SHAP} SELECT * FROM shap"

FEATURE_IMPACT_SQL = f"""WITH {HR_CTE}, {_SHAP},
imp AS (SELECT 'rating_score' AS feature, sum(abs(phi_rating) * n) / sum(n) AS impact FROM shap
        UNION ALL SELECT 'tenure_years', sum(abs(phi_tenure) * n) / sum(n) FROM shap)
SELECT feature, impact, row_number() OVER (ORDER BY impact DESC, feature)::INTEGER AS rank FROM imp
"""

STANDARDIZE_SQL = f"""WITH {HR_CTE},
l AS (SELECT *, TRY_CAST(nullif(regexp_extract(job_level, '([0-9]+)', 1), '') AS DOUBLE) AS level FROM hr),
p AS (SELECT state_of_origin, count(*) FILTER (WHERE gender = 'Female') / count(*) AS fr, avg(level) AS lv, avg(salary) AS sa, avg(age) AS ag
      FROM l WHERE state_of_origin IS NOT NULL AND gender IS NOT NULL AND level IS NOT NULL GROUP BY state_of_origin)
SELECT state_of_origin,
       CASE WHEN stddev_pop(fr) OVER () > 0 THEN (fr - avg(fr) OVER ()) / stddev_pop(fr) OVER () ELSE 0 END AS z_female_ratio,
       CASE WHEN stddev_pop(lv) OVER () > 0 THEN (lv - avg(lv) OVER ()) / stddev_pop(lv) OVER () ELSE 0 END AS z_level,
       CASE WHEN stddev_pop(sa) OVER () > 0 THEN (sa - avg(sa) OVER ()) / stddev_pop(sa) OVER () ELSE 0 END AS z_salary,
       CASE WHEN stddev_pop(ag) OVER () > 0 THEN (ag - avg(ag) OVER ()) / stddev_pop(ag) OVER () ELSE 0 END AS z_age
FROM p
"""
