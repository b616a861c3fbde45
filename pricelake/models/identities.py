"""Find item codes that are linked by shared or changed names.

The marts group by name but the feeds join by code, so codes that are linked through names end up
conflated in reports.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelake.operators.components import find_component_roots
from pricelake.operators.frames import join_groups, union_batches
from pricelake.sources.scratch import materialize


def find_item_components(price_tables: Iterable[DataFrame]) -> DataFrame:
    """Return each item code with the minimum code and size of its connected component.

    Codes that share a name are linked only to that name's minimum code, which yields the same
    components as linking every pair.
    """
    items = union_batches(table.select("item_cd", "item_nm") for table in price_tables)
    code_name_pairs = materialize(
        items.filter("item_cd != '' AND item_nm != ''").distinct(), "item-names"
    )
    min_codes = code_name_pairs.groupBy("item_nm").agg(
        F.min("item_cd").alias("smallest_cd")
    )
    edges = join_groups(code_name_pairs, min_codes, ["item_nm"]).select(
        "item_cd", "smallest_cd"
    )
    roots = find_component_roots(edges)
    non_root_counts = roots.groupBy(F.col("root").alias("group_cd")).agg(
        F.count("*").alias("others")
    )
    return (
        code_name_pairs.groupBy("item_cd")
        .agg(F.count("*").alias("name_count"))
        .join(roots.withColumnRenamed("node", "item_cd"), "item_cd", "left")
        .withColumn("group_cd", F.coalesce("root", "item_cd"))
        .transform(join_groups, non_root_counts, ["group_cd"], "left")
        .withColumn("group_size", 1 + F.zeroifnull("others"))
        .select("item_cd", "name_count", "group_cd", "group_size")
    )
