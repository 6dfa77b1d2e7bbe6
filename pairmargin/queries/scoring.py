"""Queries that use stored models for scoring, explanations, matching and incremental rescoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairmargin.model import Classifier
from pairmargin.operators import linking, matching, resolution, scoring, search
from pairmargin.plans.prediction import predict
from pairmargin.plans.upkeep import ScoreTable, split_into_batches
from pairmargin.queries import fragments as sql
from pairmargin.queries.inputs import (
    ENTITY_WIDTH,
    SPARSE_WIDTH,
    WIDTH,
    export_stored_model,
    load_valid_vectors,
    load_valid_entities,
    load_stored_model,
)
from pairmargin.sources import tables
from pairmargin.sources.folders import new_temp_path


def score_quadratic(spark: SparkSession, folder: str) -> DataFrame:
    """Return the live model's raw score for every valid single vector."""
    model = load_stored_model(spark, folder, "quad_live")
    return scoring.with_score(load_valid_vectors(spark, folder), model).select(
        "vector_id", "score"
    )


SCORE_QUADRATIC_SQL = f"""
SELECT vector_id, {sql.score()} AS score FROM {sql.VECTORS}, {sql.model("quad_live")}"""


def score_bilinear(spark: SparkSession, folder: str) -> DataFrame:
    """Score every packed pair in both directions, since the score depends on vector order."""
    model = load_stored_model(spark, folder, "pair_live")
    scored_df = scoring.score_both_directions(
        tables.LABELED_PAIRS.load(spark, folder), model
    )
    return scored_df.select("pair_id", "score", "reverse_score")


SCORE_BILINEAR_SQL = f"""
SELECT pair_id, {sql.score()} AS score, {sql.score("v", "u")} AS reverse_score
FROM {sql.PAIRS}, {sql.model("pair_live")} WHERE len(features) = 10"""


def predict_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Load the saved pair model and write each row's score or rejection reason."""
    model_path = export_stored_model(spark, folder, "pair_live")
    input_path = tables.LABELED_PAIRS.path_in(folder)
    output_path = new_temp_path(spark, "predict")
    return predict(spark, model_path, input_path, output_path).select(
        "pair_id", "mode", "score"
    )


PREDICT_BATCH_SQL = f"""
SELECT pair_id, coalesce(mode, 'rejected') AS mode, score
FROM labeled_pairs LEFT JOIN (
    SELECT pair_id, if(len(features) = 5, 'single', 'pair') AS mode, {sql.score()} AS score
    FROM {sql.PAIRS}, {sql.model("pair_live")}) USING (pair_id)"""


def score_sparse(spark: SparkSession, folder: str) -> DataFrame:
    """Score sparse vectors using only their stored entries. Invalid vectors get a null score."""
    model = load_stored_model(spark, folder, "sparse_live", SPARSE_WIDTH)
    scored_df = scoring.with_sparse_score(
        tables.SPARSE_VECTORS.load(spark, folder), model
    )
    return scored_df.select("sparse_id", "score")


SCORE_SPARSE_SQL = f"""
WITH sound AS {sql.SPARSE},
entries AS (SELECT sparse_id, unnest(ix) AS i, unnest(vals) AS x FROM sound),
cells AS (
    SELECT unnest(range(65536)) AS cell, unnest(weights) AS w FROM {sql.model("sparse_live")}),
forms AS (
    SELECT sparse_id, sum(w * a.x * b.x) AS form
    FROM entries a JOIN entries b USING (sparse_id) JOIN cells ON cell = a.i + 256 * b.i
    GROUP BY sparse_id)
SELECT sparse_id, if(ix IS NULL, NULL, intercept + coalesce(form, 0)) AS score
FROM sparse_vectors LEFT JOIN sound USING (sparse_id) LEFT JOIN forms USING (sparse_id),
     {sql.model("sparse_live")}"""


def score_linked_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the score and judgment count for each ordered entity pair that has judgments."""
    return linking.score_distinct_pairs(
        tables.PAIR_JUDGMENTS.load(spark, folder),
        tables.ENTITY_VECTORS.load(spark, folder),
        load_stored_model(spark, folder, "wide_live", ENTITY_WIDTH),
    )


SCORE_LINKED_PAIRS_SQL = f"""
SELECT left_id, right_id, n_judgments, intercept + list_dot_product(ua, x) AS score
FROM (SELECT left_id, right_id, count(DISTINCT judgment_id) AS n_judgments
      FROM pair_judgments GROUP BY ALL)
JOIN {sql.QUERY_ENTITIES} l ON l.entity_id = left_id JOIN {sql.ENTITIES} r ON r.entity_id = right_id"""


def score_by_deployment(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill predictions using the deployment active for each source as of observation time."""
    scored_df = scoring.score_with_deployed_models(
        load_valid_vectors(spark, folder),
        tables.DEPLOYMENTS.load(spark, folder),
        tables.STORED_MODELS.load(spark, folder),
        WIDTH,
    )
    return scored_df.select(
        "vector_id", "deployment_id", "score", "prediction"
    ).distinct()


SCORE_BY_DEPLOYMENT_SQL = f"""
SELECT vector_id, deployment_id, {sql.score()} AS score,
       (2 * (score >= coalesce(nullif(threshold, 'NaN'), 0))::INT - 1)::DOUBLE AS prediction
FROM (
    SELECT vector_id, u, v, deployment_id, model_name, threshold
    FROM {sql.VECTORS} x
    LEFT JOIN deployments p ON p.source_id = x.source_id AND valid_from <= observed_at
    QUALIFY row_number() OVER (
        PARTITION BY vector_id ORDER BY valid_from DESC, deployment_id DESC) = 1)
LEFT JOIN {sql.NARROW_MODELS} USING (model_name)"""


def top_matches_in_block(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entity's five highest-scoring matches within its block."""
    model = load_stored_model(spark, folder, "wide_live", ENTITY_WIDTH)
    return matching.top_matches_in_blocks(
        load_valid_entities(spark, folder), model, top=5
    )


TOP_MATCHES_IN_BLOCK_SQL = f"""
SELECT left_id, (row_number() OVER (PARTITION BY left_id ORDER BY score DESC, right_id))::INT
           AS place, right_id, score
FROM (SELECT l.entity_id AS left_id, r.entity_id AS right_id,
             intercept + list_dot_product(ua, x) AS score
      FROM {sql.QUERY_ENTITIES} l JOIN {sql.ENTITIES} r USING (block_id) WHERE left_id <> right_id)
QUALIFY place <= 5"""


def approx_top_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entity's approximate top ten matches across the table, with exact scores."""
    model = load_stored_model(spark, folder, "wide_live", ENTITY_WIDTH)
    return search.find_approx_top_matches(
        load_valid_entities(spark, folder), model, top=10
    )


def explain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's top three feature interactions by absolute score contribution."""
    model = load_stored_model(spark, folder, "quad_live")
    return scoring.get_top_score_terms(
        load_valid_vectors(spark, folder), model, "vector_id", top=3
    )


EXPLAIN_SCORES_SQL = f"""
SELECT vector_id,
       (row_number() OVER (PARTITION BY vector_id ORDER BY abs(contribution) DESC, i, j))::INT
           AS place, i::INT AS i, j::INT AS j, contribution
FROM (
    SELECT DISTINCT vector_id, i, j,
           (weights[i + 5 * j + 1] + if(i < j, weights[j + 5 * i + 1], 0)) * u[i + 1] * u[j + 1]
               AS contribution
    FROM {sql.VECTORS}, {sql.model("quad_live")}, range(5) a(i), range(5) b(j) WHERE i <= j)
QUALIFY place <= 3"""


def rescore_changes_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build the score table, apply the change feed's upserts and deletes in batches, and read it."""
    classifier = Classifier(load_stored_model(spark, folder, "quad_live"))
    score_table = ScoreTable(spark, new_temp_path(spark, "scores"), classifier)
    score_table.start(tables.LABELED_VECTORS.load(spark, folder))
    for batch_df in split_into_batches(
        tables.VECTOR_CHANGES.load(spark, folder), "change_id", n_batches=2
    ):
        score_table.merge(batch_df)
    return score_table.read()


RESCORE_CHANGES_UPSERT_SQL = f"""
WITH winners AS (
    SELECT * FROM vector_changes
    QUALIFY row_number() OVER (
        PARTITION BY vector_id ORDER BY changed_at DESC, change_id DESC) = 1),
remaining AS (
    SELECT vector_id, change_id, features FROM winners WHERE NOT is_delete
    UNION
    SELECT vector_id, NULL, features FROM labeled_vectors ANTI JOIN winners USING (vector_id))
SELECT vector_id, change_id, {sql.score("x", "x")} AS score
FROM (SELECT *, if({sql.is_valid_vector_sql("5")}, features, NULL) AS x FROM remaining),
     {sql.model("quad_live")}"""


def resolve_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Group entities into connected components of the wide model's mutual matches per block."""
    model = load_stored_model(spark, folder, "wide_live", ENTITY_WIDTH)
    return resolution.resolve(
        load_valid_entities(spark, folder), model, new_temp_path(spark, "groups")
    )


RESOLVE_ENTITIES_SQL = f"""
WITH RECURSIVE accepted AS (
    SELECT l.entity_id AS a, r.entity_id AS b FROM {sql.QUERY_ENTITIES} l JOIN {sql.ENTITIES} r
    USING (block_id) WHERE a != b AND intercept + list_dot_product(ua, x) >= 0
), matches AS (
    SELECT a, b FROM accepted INTERSECT SELECT b, a FROM accepted
), reach(entity_id, other) AS (
    SELECT entity_id, entity_id FROM {sql.ENTITIES}
    UNION SELECT entity_id, b FROM reach JOIN matches ON a = other)
SELECT entity_id, min(other) AS group_id, count(*) OVER (PARTITION BY min(other)) AS group_size,
       (SELECT count(*) FROM matches WHERE a = entity_id) AS n_matches
FROM reach GROUP BY entity_id"""
