"""Identity resolution: groups patient IDs that likely refer to one person because studies moved between them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scanledger.operators.keyed import skew_join, union_by_name
from scanledger.operators.records import require_keys, study_records
from scanledger.scratch import materialize


def group_patient_identities(
    patients: DataFrame, studies: DataFrame, responses: DataFrame
) -> DataFrame:
    """Group patient IDs that are linked, directly or transitively, by having ever shared a study."""
    key_cols = ["patient_id", "studyinstanceuid"]
    all_pairs = union_by_name(
        studies.select(*key_cols), study_records(responses).select(*key_cols)
    )
    patient_studies = materialize(require_keys(all_pairs, *key_cols).distinct())

    # Link each patient ID to the study's lowest patient ID to connect them all without a pairwise self-join.
    min_patient_ids = patient_studies.groupBy("studyinstanceuid").agg(
        F.min("patient_id").alias("first")
    )
    edges = skew_join(patient_studies, min_patient_ids, "studyinstanceuid", "inner")
    components = connected_components(edges.select("patient_id", "first")).toDF(
        "patient_id", "component"
    )

    patient_components = (
        union_by_name(edges, require_keys(patients.select("patient_id"), "patient_id"))
        .groupBy("patient_id")
        .agg(
            F.count_if(F.col("patient_id") == F.col("first")).alias(
                "studies_held_first"
            ),
            F.bool_or(F.col("first").isNull()).alias("in_catalog"),
        )
        .join(components, "patient_id", "left")
        .withColumn("component", F.coalesce("component", "patient_id"))
    )
    patient_components = materialize(patient_components)
    group_stats = patient_components.groupBy("component").agg(
        F.min("patient_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("studies_held_first").alias("group_studies"),
    )
    return skew_join(patient_components, group_stats, "component", "inner").select(
        "patient_id", "group_id", "group_size", "group_studies", "in_catalog"
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with a representative node of its connected `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration merges every node into the neighbour with the lowest hash, itself
    included. This removes a constant fraction of the nodes, so even long chains converge quickly, and the
    edge list never grows. Labels are then resolved backwards from the last, smallest iteration.
    """
    edges = _symmetrize_edges(input_edges)
    merge_history = []
    while not merge_history or not edges.isEmpty():
        merge_targets = _choose_merge_targets(edges, seed=len(merge_history))
        merge_history.append(merge_targets)
        edges = _symmetrize_edges(
            _relabel(
                _relabel(edges.filter("node < neighbour"), "node", merge_targets),
                "neighbour",
                merge_targets,
            )
        )

    labels = merge_history.pop()
    while merge_history:
        labels = materialize(_relabel(merge_history.pop(), "component", labels))
    return labels


def _choose_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    node_key, neighbour_key = (
        F.struct(F.xxhash64(F.lit(seed), endpoint), F.col(endpoint).alias("id"))
        for endpoint in edges.columns
    )
    return materialize(
        edges.groupBy("node").agg(
            F.least(node_key, F.min(neighbour_key))["id"].alias("component")
        )
    )


def _symmetrize_edges(input_edges: DataFrame) -> DataFrame:
    src, dst = map(F.col, input_edges.columns)
    edges = input_edges.filter(src != dst).select(
        F.stack(F.lit(2), src, dst, dst, src).alias("node", "neighbour")
    )
    return materialize(edges.distinct())


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = df.join(labels.toDF(column, "_label"), column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)
