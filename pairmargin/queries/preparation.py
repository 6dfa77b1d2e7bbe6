"""Queries that generate, ingest, validate, reshape, split and scale labeled data."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pairmargin.errors import InputError
from pairmargin.functions.checks import signed_label
from pairmargin.functions.vectors import apply_scaler
from pairmargin.operators import preparation, scaling
from pairmargin.operators.linking import build_packed_pairs
from pairmargin.plans import intake
from pairmargin.queries import fragments as sql
from pairmargin.queries.inputs import ENTITY_WIDTH, READING_WIDTH, WIDTH
from pairmargin.sources import synthetic, tables
from pairmargin.sources.folders import new_temp_path


def synth_single_vector(spark: SparkSession, folder: str) -> DataFrame:
    """Generate class-balanced single vectors for load tests, as many as in the input table."""
    n_rows = tables.LABELED_VECTORS.load(spark, folder).count()
    return synthetic.single_vectors(spark, n_rows, WIDTH)


def synth_vector_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Generate class-balanced count vector pairs to test pair mode, as many as input vectors."""
    n_rows = tables.LABELED_VECTORS.load(spark, folder).count()
    return synthetic.vector_pairs(spark, n_rows, WIDTH)


def ingest_text_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Parse exported text lines into a typed table and report each line's parse status."""
    lines_df = tables.VECTOR_LINES.load(spark, folder)
    ingested_df = intake.ingest_text(lines_df, new_temp_path(spark, "ingest"), WIDTH)
    return ingested_df.select("line_id", "file_name", "status", "label", "features")


INGEST_TEXT_VECTORS_SQL = r"""
WITH lines AS (
    SELECT line_id, file_name, trim(raw_line, ' ' || chr(9) || chr(13)) AS text,
           regexp_split_to_array(text, '[ \t]+') AS tokens,
           '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?' AS number
    FROM vector_lines WHERE text <> '' AND text NOT LIKE '#%'),
parsed AS (
    SELECT line_id, file_name,
           if(regexp_full_match(tokens[1], number), TRY_CAST(tokens[1] AS DOUBLE), NULL) AS y,
           [TRY_CAST(split_part(t, ':', 1) AS DOUBLE) FOR t IN tokens[2:]] AS ix,
           [if(regexp_full_match(t, '[0-9]+:' || number),
               TRY_CAST(split_part(t, ':', 2) AS DOUBLE), NULL) FOR t IN tokens[2:]] AS vals,
           CASE WHEN len([v FOR v IN list_append(vals, y) IF isfinite(v)]) <= len(vals)
                    THEN 'bad_syntax'
                WHEN y NOT IN (1, -1, 0) THEN 'bad_label'
                WHEN ix <> [i::DOUBLE FOR i IN range(1, 6) IF i::DOUBLE IN ix] THEN 'bad_index'
                ELSE 'ok' END AS status
    FROM lines)
SELECT line_id, file_name, status, if(status = 'ok', if(y = 1, 1, -1), NULL)::DOUBLE AS label,
       if(status = 'ok',
          [coalesce(vals[list_position(ix, i::DOUBLE)], 0) FOR i IN range(1, 6)], NULL) AS features
FROM parsed"""


def labeled_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return valid labeled readings with their mixed-type columns assembled into one vector."""
    valid_df = preparation.filter_valid_rows(
        tables.READINGS.load(spark, folder), READING_WIDTH
    )
    return valid_df.select("reading_id", "label", "features")


LABELED_POINTS_SQL = (
    f"SELECT reading_id, y AS label, features FROM {sql.READINGS} WHERE y NOT NULL"
)


def pair_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Join judgments to entity vectors and pack each pair for pair training and scoring."""
    judgments_df = tables.PAIR_JUDGMENTS.load(spark, folder)
    return build_packed_pairs(
        judgments_df, tables.ENTITY_VECTORS.load(spark, folder), ENTITY_WIDTH
    ).select(
        "judgment_id",
        signed_label(col("label")).alias("label"),
        col("features").cast("array<double>"),
    )


PAIR_PACK_SQL = f"""
SELECT judgment_id, {sql.SIGNED_LABEL} AS label, l.x || r.x AS features
FROM pair_judgments
JOIN {sql.ENTITIES} l ON l.entity_id = left_id JOIN {sql.ENTITIES} r ON r.entity_id = right_id"""


def pair_split(spark: SparkSession, folder: str) -> DataFrame:
    """Unpack each packed pair into its ``u`` and ``v`` vectors."""
    unpacked_df = preparation.unpack_pairs(
        tables.LABELED_PAIRS.load(spark, folder), WIDTH
    )
    return unpacked_df.select("pair_id", "is_pair", "u", "v")


PAIR_SPLIT_SQL = f"SELECT pair_id, len(features) = 10 AS is_pair, u, v FROM {sql.PAIRS}"


def feature_dim(spark: SparkSession, folder: str) -> DataFrame:
    """Profile vector lengths per dense table and report whether the dimension can be inferred."""
    dense_tables = (tables.LABELED_VECTORS, tables.LABELED_PAIRS, tables.ENTITY_VECTORS)
    return preparation.profile_vector_lengths(
        {table.name: table.load(spark, folder) for table in dense_tables}
    )


FEATURE_DIM_SQL = """
SELECT table_name, n_features, count(*) AS n_rows,
       row_number() OVER (PARTITION BY table_name ORDER BY count(*) DESC, n_features) = 1
           AS is_commonest,
       count(*) OVER (PARTITION BY table_name) = 1 AND n_features > 0 AS can_infer
FROM (SELECT 'labeled_vectors' AS table_name, len(features)::INT AS n_features FROM labeled_vectors
      UNION ALL SELECT 'labeled_pairs', len(features)::INT FROM labeled_pairs
      UNION ALL SELECT 'entity_vectors', len(features)::INT FROM entity_vectors)
WHERE n_features IS NOT NULL GROUP BY table_name, n_features"""


def validate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine vectors that are invalid for training and count rows per source and status."""
    df = tables.LABELED_VECTORS.load(spark, folder)
    return intake.validate_and_quarantine(df, new_temp_path(spark, "validate"), WIDTH)


VALIDATE_VECTORS_SQL = f"""
SELECT source_id,
       CASE WHEN features IS NULL THEN 'no_features' WHEN len(features) <> 5 THEN 'bad_length'
            WHEN NOT {sql.is_valid_vector_sql("5")} THEN 'bad_value' WHEN label IS NULL THEN 'no_label'
            WHEN label NOT IN (1, -1, 0) THEN 'bad_label' ELSE 'ok' END AS status,
       count(*) AS n_rows, count(*) / sum(count(*)) OVER (PARTITION BY source_id) AS share
FROM labeled_vectors GROUP BY source_id, status"""


def random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign vectors to a deterministic 70/30 train/test split, keeping duplicate IDs together."""
    split_df = preparation.with_train_test_split(
        tables.LABELED_VECTORS.load(spark, folder), "vector_id"
    )
    return split_df.select("vector_id", "source_id", "side")


RANDOM_SPLIT_SQL = f"""
SELECT vector_id, source_id, if({sql.is_train_sql("vector_id")}, 'train', 'test') AS side
FROM labeled_vectors"""


def _split_readings(spark: SparkSession, folder: str) -> DataFrame:
    valid_df = preparation.filter_valid_vectors(
        tables.READINGS.load(spark, folder), READING_WIDTH
    )
    return preparation.with_train_test_split(valid_df, "reading_id")


def scaler_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Compute feature means and standard deviations on training readings only to avoid leakage."""
    train_df = _split_readings(spark, folder).where("side = 'train'")
    return scaling.compute_feature_statistics(train_df, READING_WIDTH)


SCALER_FIT_SQL = f"""
SELECT i::INT AS feature, count(*) AS n_rows, avg(x) AS mean,
       if(min(x) = max(x), 0, stddev_samp(x)) AS std
FROM (SELECT unnest(range(6)) AS i, unnest(features) AS x FROM {sql.READINGS} WHERE trains)
GROUP BY i"""


def scaler_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Return centered, scaled and standardized readings using training set statistics."""
    readings_df = _split_readings(spark, folder)
    try:
        scaler = scaling.fit_scaler(readings_df.where("side = 'train'"), READING_WIDTH)
    except InputError:
        readings_df, scaler = readings_df.limit(0), None

    def scale_features(**scaler_options: bool):
        return apply_scaler(
            col("features"), scaler and replace(scaler, **scaler_options)
        )

    return readings_df.select(
        "reading_id",
        "side",
        scale_features(with_mean=True).alias("centered"),
        scale_features(with_std=True).alias("scaled"),
        scale_features(with_mean=True, with_std=True).alias("standardized"),
    )


SCALER_TRANSFORM_SQL = f"""
SELECT reading_id, if(trains, 'train', 'test') AS side,
       list(x - mean ORDER BY feature) AS centered,
       list(if(std = 0, 0, x / std) ORDER BY feature) AS scaled,
       list(if(std = 0, 0, (x - mean) / std) ORDER BY feature) AS standardized
FROM (SELECT *, features[feature + 1] AS x FROM {sql.READINGS}, ({SCALER_FIT_SQL})) GROUP BY ALL"""
