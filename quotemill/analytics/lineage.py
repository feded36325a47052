"""Entity resolution: link the ids of the same asset by their historical symbols and names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, nullif

from quotemill.functions.labels import normalize_label
from quotemill.operators.components import component_roots
from quotemill.operators.groups import SaltedGroups
from quotemill.session import checkpointed


def _build_label_edges(history: DataFrame) -> DataFrame:
    """Build an edge per asset id and label, with the pair's ``first_date`` and the label's smallest id as ``anchor``.

    A label with a blank symbol or name is not matched and produces a self-loop.
    """
    label_cols = ["symbol", "asset_name"]
    asset_labels = (
        history.groupBy("asset_id", *label_cols)
        .agg(F.min("load_date").alias("first_date"))
        .withColumns(
            {name: nullif(normalize_label(col(name)), lit("")) for name in label_cols}
        )
    )
    asset_labels = checkpointed(asset_labels)
    by_label = SaltedGroups(history.sparkSession, label_cols, spread_by=["asset_id"])
    edges = by_label.join(
        asset_labels,
        by_label.agg(asset_labels, F.min("asset_id").alias("anchor")),
        "left",
    )
    return edges.select(
        "asset_id", "first_date", coalesce("anchor", "asset_id").alias("anchor")
    )


def resolve_asset_lineages(history: DataFrame) -> DataFrame:
    """Group the asset ids that ever shared a symbol and name, directly or transitively, ignoring case.

    Each id is assigned its smallest anchor as ``home``. Only ids with multiple anchors can connect these groups,
    so connected components runs on those few edges and skips ids that only share a common label.
    """
    spark = history.sparkSession
    edges = checkpointed(_build_label_edges(history))
    by_asset = SaltedGroups(spark, ["asset_id"], spread_by=["anchor"])
    min_anchor = F.min("anchor").alias("home")
    is_bridge = (F.min("anchor") < F.max("anchor")).alias("is_bridge")
    assets = checkpointed(
        by_asset.agg(edges, min_anchor, is_bridge, F.min("first_date").alias("listed"))
    )
    roots = component_roots(
        by_asset.join(edges, assets.filter("is_bridge")), "anchor", "home"
    )

    by_min_anchor = SaltedGroups(spark, ["home"], spread_by=["asset_id"])
    anchor_stats = (
        by_min_anchor.agg(
            assets, count("*").alias("assets"), F.min("listed").alias("first_date")
        )
        .join(roots.withColumnRenamed("node", "home"), "home", "left")
        .withColumn("lineage_id", coalesce("root", "home"))
    )
    lineages = SaltedGroups(spark, ["lineage_id"], spread_by=["home"]).with_values(
        anchor_stats,
        F.sum("assets").alias("lineage_size"),
        F.min("first_date").alias("lineage_first_date"),
    )
    return by_min_anchor.join(assets, lineages).select(
        "asset_id", "lineage_id", "lineage_size", "lineage_first_date"
    )
