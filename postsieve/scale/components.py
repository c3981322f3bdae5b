"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postsieve.scale.joins import JoinSide, lookup
from postsieve.scale.stages import materialise_to_parquet


def label_components(df: DataFrame, node_col: str, edges_df: DataFrame) -> DataFrame:
    """Replace each value of ``node_col`` with the representative node of its connected component.

    ``edges_df`` has two columns, ``a`` and ``b``, of the node's type. Each iteration merges every node into
    the neighbour with the lowest hash. This shrinks the graph by a constant factor even along chains, so the
    iteration count is logarithmic in component size, regardless of diameter. Neighbours are aggregated
    rather than collected into lists, so high-degree nodes are safe.
    """
    mappings = []
    for seed in count():
        edges_df = (
            edges_df.where("a != b")
            .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
            .distinct()
        )
        edges_df = materialise_to_parquet(edges_df, "edges")
        if edges_df.isEmpty():
            break
        min_endpoint_expr = (
            f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS low"
        )
        mapping = JoinSide.of(
            edges_df.selectExpr("explode(array(a, b)) AS _node", min_endpoint_expr)
            .groupBy("_node")
            .agg(F.expr(f"min_by(low, xxhash64({seed}, low)) AS _into"))
        )
        mappings.append(mapping)
        edges_df = _merged(_merged(edges_df, "a", mapping), "b", mapping)
    if not mappings:
        return df

    # Compose the mappings in reverse, smallest first, so the input is joined only once.
    labels = mappings.pop()
    for mapping in reversed(mappings):
        labels = JoinSide.of(_merged(mapping.table, "_into", labels))
    return _merged(df, node_col, labels)


def _merged(df: DataFrame, node_col: str, mapping: JoinSide) -> DataFrame:
    select_exprs = (
        f"coalesce(_label, {name}) AS {name}" if name == node_col else name
        for name in df.columns
    )
    return lookup(df, mapping.renamed(node_col, "_label"), node_col).selectExpr(
        *select_exprs
    )
