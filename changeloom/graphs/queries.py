"""Entry points for running the graph analyses on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeloom.graphs import attention, components, overlap, renames
from changeloom.sources.dataset import Dataset


def domain_editor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the editor overlap between pairs of wikis."""
    return overlap.domain_editor_overlap(Dataset(spark, data_dir).stream_changes())


def coedited_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page pairs within a wiki that share at least three editors."""
    return overlap.coedited_pages(Dataset(spark, data_dir).stream_changes())


def similar_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find account pairs with similar sets of edited pages."""
    return overlap.similar_accounts(Dataset(spark, data_dir).stream_changes())


def collaboration_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group editors who are connected by editing the same page on the same day."""
    return components.collaboration_groups(Dataset(spark, data_dir).stream_changes())


def page_attention_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over editors' page-to-page transitions."""
    return attention.page_attention_rank(Dataset(spark, data_dir).stream_changes())


def page_rename_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each page move to the page's final title."""
    return renames.page_rename_chains(Dataset(spark, data_dir).topic_records())
