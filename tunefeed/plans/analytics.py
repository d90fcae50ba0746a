"""Analytics over valid records: sketches, sampling, collaboration clusters,
near-duplicate titles and theme prediction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunefeed.config import MIN_YEAR
from tunefeed.functions import norm_name, norm_theme, norm_title_form
from tunefeed.operators import classify as CL
from tunefeed.operators import sketches as SK
from tunefeed.operators.graph import connected_components, with_component_size
from tunefeed.operators.similarity import one_edit_edges
from tunefeed.plans.songs import song_rows, valid_song_rows
from tunefeed.session import checkpointed, work_dir

# Credit separators that join two artists in one credit (case-sensitive).
# " & " is not one: band names use it.
CREDIT_SEPARATORS = (" feat. ", " x ")


def _valid_with_artist(spark: SparkSession, root: str, max_year: int | None) -> DataFrame:
    valid = valid_song_rows(spark, root, MIN_YEAR, max_year)
    return valid.withColumn("norm_artist", norm_name("artist")).where(F.col("norm_artist") != "")


def approx_distinct_artists_per_year(spark: SparkSession, root: str, max_year: int | None = None) -> DataFrame:
    """Per year: exact valid records and an HLL estimate of distinct artists.

    One aggregation does both: artists whose normal form is empty enter the
    sketch as null, which it skips, while they still count as records.
    """
    valid = valid_song_rows(spark, root, MIN_YEAR, max_year).withColumn("norm_artist", norm_name("artist"))
    artist = F.when(F.col("norm_artist") != "", F.col("norm_artist"))
    per_year = valid.groupBy(F.col("year_int").alias("year")).agg(
        F.count(F.lit(1)).alias("records"),
        F.hll_sketch_agg(artist, SK.HLL_LG_K).alias("_sketch"),
    )
    return per_year.select(
        "year", "records", F.hll_sketch_estimate("_sketch").cast("double").alias("artists_est")
    )


def approx_year_quantiles_by_theme(spark: SparkSession, root: str, max_year: int | None = None) -> DataFrame:
    """Per normalized theme: valid records and approximate year quartiles."""
    valid = valid_song_rows(spark, root, MIN_YEAR, max_year).withColumn("theme", norm_theme("theme"))
    return SK.quartiles(valid, "theme", "year_int")


def approx_top_artists(spark: SparkSession, root: str, min_share: float = 0.01, max_year: int | None = None) -> DataFrame:
    """Artists holding at least ``min_share`` of valid records, with counts."""
    valid = _valid_with_artist(spark, root, max_year)
    return SK.heavy_hitters(valid, "norm_artist", min_share)


def sample_songs_by_theme(
    spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42, max_year: int | None = None
) -> DataFrame:
    """A reproducible sample: each valid record kept with probability ``fraction``.

    Every theme (normalized, null as its own stratum) is sampled at the same
    rate, so the sample is stratified by construction.
    """
    valid = valid_song_rows(spark, root, MIN_YEAR, max_year)
    kept = SK.bernoulli_sample(valid, fraction, seed, ("object_id", "line_no"))
    return kept.select("object_id", "line_no", norm_theme("theme").alias("theme"))


def credit_parts(artist: str = "artist") -> F.Column:
    """Normalized, non-empty names of a credit split at the separators."""
    pattern = "|".join(s.replace(".", "\\.") for s in CREDIT_SEPARATORS)
    parts = F.transform(F.split(F.col(artist), pattern), lambda p: norm_name(p))
    return F.array_distinct(F.filter(parts, lambda p: p != ""))


def artist_credit_components(spark: SparkSession, root: str, max_year: int | None = None) -> DataFrame:
    """Collaboration clusters: connected components of the credit graph.

    Names of one credit are linked through the credit's smallest name (a
    star has the same components as the full clique, with fewer edges).
    """
    valid = valid_song_rows(spark, root, MIN_YEAR, max_year)
    # Read by the node list, the edge list and the isolated-node pass: written
    # once to the checkpoint folder rather than recomputed from the records.
    credits = checkpointed(valid.select(credit_parts().alias("parts")).where(F.size("parts") > 0).distinct())
    nodes = credits.select(F.explode("parts").alias("node")).distinct()
    edges = credits.where(F.size("parts") > 1).select(
        F.array_min("parts").alias("src"), F.explode("parts").alias("dst")
    )
    comps = with_component_size(connected_components(nodes, edges))
    return comps.select(F.col("node").alias("norm_artist"), "component", "size")


def near_duplicate_title_groups(spark: SparkSession, root: str, max_year: int | None = None) -> DataFrame:
    """Within each artist, title spellings linked by single edits, grouped."""
    valid = _valid_with_artist(spark, root, max_year)
    forms = checkpointed(
        valid.select("norm_artist", norm_title_form("title").alias("title_form"))
        .where(F.col("title_form") != "")
        .distinct()
    )
    edges = one_edit_edges(forms, "norm_artist", "title_form")
    nodes = forms.select(F.struct("norm_artist", "title_form").alias("node"))
    pairs = edges.select(
        F.struct("norm_artist", F.col("src").alias("title_form")).alias("src"),
        F.struct("norm_artist", F.col("dst").alias("title_form")).alias("dst"),
    )
    comps = with_component_size(connected_components(nodes, pairs))
    return comps.select(
        F.col("node.norm_artist").alias("norm_artist"),
        F.col("node.title_form").alias("title_form"),
        F.col("component.title_form").alias("group_form"),
        F.col("size").alias("group_size"),
    )


def predict_missing_theme(
    spark: SparkSession, root: str, holdout: float = 0.2, seed: int = 7, min_share: float = 0.01,
    model_path: str | None = None, report=print,
) -> DataFrame:
    """Fill in missing themes with a model trained on artist and title.

    Labels are normalized themes held by at least ``min_share`` of all
    records, the header value excluded. A random ``holdout`` share of the
    labelled records (by record key) checks the model: its accuracy and the
    most common label's share are reported. The model is saved, then
    predicts a label for every record whose theme is null or blank.
    """
    rows = song_rows(spark, root).select(
        "object_id", "line_no",
        norm_theme("theme").alias("label"),
        norm_name("artist").alias("norm_artist"),
        norm_title_form("title").alias("title_form"),
    ).withColumn("tokens", CL.theme_tokens())
    rows = checkpointed(rows)
    total = rows.count()
    label_counts = rows.where(F.col("label").isNotNull()).groupBy("label").count()
    labels = [
        r["label"] for r in label_counts.where(F.col("count") >= min_share * total).collect()
        if r["label"] != "theme"
    ]
    labelled = rows.where(F.col("label").isin(labels))
    u = SK.uniform_by_key(seed, "object_id", "line_no")
    train, test = labelled.where(u >= holdout), labelled.where(u < holdout)
    model = CL.fit_theme_model(train, labels)
    acc, base = CL.accuracy(model, test, labels)
    if report is not None:
        report(f"theme model: holdout accuracy {acc:.4f}, most common label share {base:.4f}")
    model.write().overwrite().save(model_path or f"{work_dir(spark, 'theme-model')}/model")
    missing = rows.where(F.col("label").isNull())
    return CL.predict(model, missing, labels).select("object_id", "line_no", F.col("predicted").alias("theme"))
