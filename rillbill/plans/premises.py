"""Reconciling addresses and grouping accounts that belong to one premises.

Address variants are found on the normalized key; near-identical keys (typos in the street name) are
clustered by edit distance, and accounts are grouped through shared locations, lots and normalized
addresses. Candidate pairs are only ever generated where they can match, never as all pairs of a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillbill.operators.graph import connected_components
from rillbill.operators.services import ACCOUNT, lot_addresses
from rillbill.sources.tables import BillingTables

# Greatest edit distance between the street parts of two addresses in one cluster.
MAX_EDITS = 2
# Addresses with one number that are compared with each other directly. Up to about this many, that costs less than
# finding the close ones through strings with letters left out.
TOGETHER = 200


def address_variant_groups(tables: BillingTables) -> DataFrame:
    """Normalized addresses typed in at least two ways, with the spellings found."""
    lots = lot_addresses(tables.lots).where(F.col("norm_key").isNotNull())
    return (lots.groupBy("norm_key")
            .agg(F.count_distinct("addr_key").alias("n_variants"), F.count(F.lit(1)).alias("n_lots"),
                 F.array_sort(F.collect_set("serv_addr")).alias("variants"))
            .where(F.col("n_variants") >= 2))


def _deletions(text: F.Column) -> F.Column:
    """Every string made from `text` by deleting at most two characters, as an array.

    Two strings lie within edit distance two only if some variant of one equals some variant of the other, so an
    equi-join on the variants finds every candidate pair and only those that can match.
    """
    n = F.length(text)
    # Deleting position i (1-based) of the text, and positions i < j.
    one = F.when(n >= 1, F.transform(F.sequence(F.lit(1), n),
                                     lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1))))
    two = F.when(n >= 2, F.flatten(F.transform(
        F.sequence(F.lit(1), n - 1),
        lambda i: F.transform(F.sequence(i + 1, n),
                              lambda j: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1, j - i - 1),
                                                 F.substr(text, j + 1))))))
    return F.array_distinct(F.concat(F.array(text), F.coalesce(one, F.array()), F.coalesce(two, F.array())))


def close_addresses(keys: DataFrame, together: int = TOGETHER) -> DataFrame:
    """Pairs `src`, `dst` of keys with equal numbers whose rests differ by at most two edits; a pair may repeat.

    keys: distinct `norm_key` with its `number` and `rest`. Where at most `together` keys have a number, all of them are
    compared. Keys of more frequent numbers meet only where a hash of their rests with letters left out is equal.
    The exploded rows are far larger than the table they come from, so both sides are shuffled and never broadcast.
    """
    sized = keys.join(keys.groupBy("number").agg(F.count(F.lit(1)).alias("n")), "number")
    few = sized.where(F.col("n").between(2, together)).select("norm_key", "number", "rest")
    many = (sized.where(F.col("n") > together)
            .select("norm_key", "number", "rest",
                    F.explode(F.transform(_deletions(F.col("rest")), lambda v: F.xxhash64("number", v))).alias("variant")))

    def pairs(rows: DataFrame, by: list[str]) -> DataFrame:
        other = rows.select(*by, F.col("norm_key").alias("dst"), F.col("rest").alias("other"))
        return (rows.withColumnRenamed("norm_key", "src").hint("merge").join(other, by)
                .where((F.col("src") < F.col("dst"))
                       & F.levenshtein("rest", "other", MAX_EDITS).between(0, MAX_EDITS))
                .select("src", "dst"))

    return pairs(few, ["number"]).unionByName(pairs(many, ["variant", "number"]))


def address_variant_clusters(tables: BillingTables) -> DataFrame:
    """Cluster normalized addresses whose numbers agree and whose street parts differ by at most two edits.

    Clusters are connected components, so closeness is transitive. cluster_key is the smallest member by
    code point, and cluster_size the number of keys in the cluster.
    """
    keys = (lot_addresses(tables.lots).where(F.col("norm_key").isNotNull()).select("norm_key").distinct()
            .select("norm_key",
                    F.when(F.instr("norm_key", " ") > 0, F.substring_index("norm_key", " ", 1))
                    .otherwise(F.col("norm_key")).alias("number"),
                    F.when(F.instr("norm_key", " ") > 0, F.expr("substr(norm_key, instr(norm_key, ' ') + 1)"))
                    .otherwise(F.lit("")).alias("rest"))
            .checkpoint())
    labels = connected_components(keys.select(F.col("norm_key").alias("node")), close_addresses(keys))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "component")
            .select(F.col("node").alias("norm_key"), F.col("component").alias("cluster_key"), "cluster_size"))


def premise_groups(tables: BillingTables) -> DataFrame:
    """Group accounts that share a location, a lot or a normalized address, transitively.

    Each shared value links its accounts to the smallest of them (a star), not to each other, so a
    complex with thousands of accounts adds thousands of edges, not millions.
    """
    node = F.struct(F.col("cust_no"), F.col("cust_sequence"))
    accounts = tables.accounts.select(*ACCOUNT, "lot_no")
    lots = lot_addresses(tables.lots).select("lot_no", "norm_key")
    with_key = accounts.join(lots, "lot_no", "left").select(*ACCOUNT, "lot_no", "norm_key", node.alias("node"))

    def stars(by: str) -> DataFrame:
        rows = with_key.where(F.col(by).isNotNull())
        hub = rows.groupBy(by).agg(F.min("node").alias("hub"))
        return rows.join(hub, by).select(F.col("node").alias("src"), F.col("hub").alias("dst"))

    edges = stars("cust_no").unionByName(stars("lot_no")).unionByName(stars("norm_key"))
    labels = connected_components(with_key.select("node"), edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, "component")
            .select(F.col("node.cust_no").alias("cust_no"), F.col("node.cust_sequence").alias("cust_sequence"),
                    F.col("component.cust_no").alias("group_cust_no"),
                    F.col("component.cust_sequence").alias("group_cust_sequence"), "group_size"))
