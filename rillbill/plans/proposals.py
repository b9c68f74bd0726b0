"""Proposed links between sewer and water accounts whose addresses differ, for staff to confirm."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillbill.operators import services
from rillbill.operators.services import ACCOUNT
from rillbill.plans.unbilled import without_counterpart
from rillbill.sources.tables import BillingTables

#: Greatest edit distance between two addresses that may be one.
MAX_EDITS = 3


def _pieces(text: Column, length: Column, shift: Column) -> Column:
    """The pieces, one more than MAX_EDITS, of a text of `length` characters, as they stand in `text` when moved by `shift`."""
    parts = MAX_EDITS + 1
    bounds = [F.floor(length * i / parts).cast("int") for i in range(parts + 1)]
    return F.array(*[
        F.when((start + shift >= 0) & (end + shift <= F.length(text)),
               F.struct(length.alias("length"), F.lit(i).alias("nth"), F.substr(text, start + shift + 1, end - start).alias("piece")))
        for i, (start, end) in enumerate(zip(bounds, bounds[1:]))])


def close_addresses(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of normalized addresses of `left` and `right` that may be one premises, with their edit `distance`.

    Both inputs have one column `norm_key` of distinct values. A pair has the same leading number, and either at most MAX_EDITS
    edits or one address is the other followed by more words, such as a unit. Of a text cut into one piece more than
    there are edits, at least one piece stays whole and moves by no more places than there are edits, so pairs are joined on
    pieces, never on the number alone.
    """
    number = F.regexp_extract("norm_key", r"^\d+", 0)
    rest = F.substr("norm_key", F.length("number") + 1)

    def split(keys: DataFrame, name: str) -> DataFrame:
        return (keys.select(F.col("norm_key").alias(name), number.alias("number"), "norm_key").where("number <> ''")
                .withColumn("rest", rest).drop("norm_key"))

    a, b = split(left, "a"), split(right, "b")
    whole = _pieces(F.col("rest"), F.length("rest"), F.lit(0))
    size = F.length("rest")
    moved = F.flatten(F.transform(
        F.sequence(F.greatest(size - MAX_EDITS, F.lit(0)), size + MAX_EDITS),
        lambda length: F.flatten(F.transform(F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS)),
                                             lambda shift: _pieces(F.col("rest"), length, shift)))))
    pieces = a.select("a", "number", F.explode(whole).alias("piece"))
    probes = b.select("b", "number", F.explode(F.array_distinct(F.array_compact(moved))).alias("piece"))
    edited = (pieces.join(probes, ["number", "piece"]).select("a", "b").distinct()
              .withColumn("distance", F.levenshtein("a", "b", MAX_EDITS)).where("distance >= 0"))

    def beginnings(keys: DataFrame, name: str) -> DataFrame:
        """Every address with what comes before each of its spaces."""
        words = F.split(name, " ")
        shorter = F.transform(F.sequence(F.lit(1), F.size(words) - 1), lambda n: F.array_join(F.slice(words, 1, n), " "))
        return keys.where(F.instr(name, " ") > 0).select(name, "number", F.explode(shorter).alias("start"))

    more = (beginnings(a, "a").join(b.select("b", "number", F.col("b").alias("start")), ["number", "start"]).select("a", "b")
            .unionByName(beginnings(b, "b").join(a.select("a", "number", F.col("a").alias("start")), ["number", "start"])
                         .select("a", "b")))
    return edited.unionByName(more.withColumn("distance", F.abs(F.length("a") - F.length("b")))).distinct()


def matched(left: DataFrame, right: DataFrame, edges: DataFrame) -> DataFrame:
    """Pairs of `left` and `right` accounts, each in one pair at most, taken in order of distance, left and right account.

    `left` and `right` have an `account` and its `place`; `edges` has the `distance` between a place `a` of the left and a
    place `b` of the right. In each round, two places whose first free accounts prefer each other pair up their accounts in
    order, for as long as no account of an equally close place comes before. So accounts are compared by place, and a place
    with many accounts takes no more rounds than it changes partners.
    """
    found = None
    edges = edges.checkpoint()
    while True:
        firsts = (edges.join(left.groupBy(F.col("place").alias("a")).agg(F.min("account").alias("first_a")), "a")
                  .join(right.groupBy(F.col("place").alias("b")).agg(F.min("account").alias("first_b")), "b"))
        order = F.struct("distance", "first_a", "first_b")

        def rival(side: str, other: str) -> Column:
            """The first account that another place, as near to the one on this side, offers instead."""
            ranks = Window.partitionBy(side, "distance").orderBy(other)
            return F.lead(other).over(ranks)

        best = (firsts.withColumn("rival_b", rival("a", "first_b")).withColumn("rival_a", rival("b", "first_a"))
                .withColumn("best_a", F.min(order).over(Window.partitionBy("a")))
                .withColumn("best_b", F.min(order).over(Window.partitionBy("b")))
                .where((order == F.col("best_a")) & (order == F.col("best_b"))))

        def queue(accounts: DataFrame, side: str) -> DataFrame:
            """Accounts of the chosen places that come before any rival, numbered in order."""
            rows = accounts.join(best.select(F.col(side).alias("place"), "a", "b", "distance", f"rival_{side}"), "place")
            free = rows.where(F.col(f"rival_{side}").isNull() | (F.col("account") < F.col(f"rival_{side}")))
            turn = F.row_number().over(Window.partitionBy("a", "b").orderBy("account"))
            return free.select("a", "b", "distance", turn.alias("turn"), F.col("account").alias(f"{side}_account"))

        pairs = (queue(left, "a").join(queue(right, "b"), ["a", "b", "distance", "turn"])
                 .select("a_account", "b_account", "distance").checkpoint())
        found = pairs if found is None else found.unionByName(pairs)
        if pairs.isEmpty():
            return found
        left = left.join(pairs.select(F.col("a_account").alias("account")), "account", "left_anti").checkpoint()
        right = right.join(pairs.select(F.col("b_account").alias("account")), "account", "left_anti").checkpoint()


def proposed_water_links(tables: BillingTables) -> DataFrame:
    """The water account that probably belongs to each sewer account without one, over all cycles.

    Sewer accounts without water service, at addresses without any, are paired with water accounts in the opposite
    position. They must share a lot or have close normalized addresses (see `close_addresses`). The closest pairs come
    first, and no account is in two.
    """
    columns = [*ACCOUNT, "lot_no", "norm_key", "serv_addr"]
    sewer = services.sewer_services(tables, None).select(columns).distinct()
    water = services.water_services(tables, None).select(columns).distinct()
    # Accounts on one lot share its normalized address, which rules them out, unless the lot has none.
    place = F.coalesce("norm_key", F.concat(F.lit("lot "), F.col("lot_no").cast("string"))).alias("place")
    account = F.struct(*ACCOUNT).alias("account")
    left = without_counterpart(sewer, water).select(account, place, "norm_key", "serv_addr").checkpoint()
    right = without_counterpart(water, sewer).select(account, place, "norm_key", "serv_addr").checkpoint()

    def keys(rows: DataFrame) -> DataFrame:
        return rows.where("norm_key is not null").select("norm_key").distinct()

    def lots(rows: DataFrame) -> DataFrame:
        return rows.where("norm_key is null").select("place").distinct()

    same_lot = lots(left).join(lots(right), "place").select(F.col("place").alias("a"), F.col("place").alias("b"),
                                                           F.lit(0).alias("distance"))
    edges = close_addresses(keys(left), keys(right)).unionByName(same_lot)
    pairs = matched(left.select("account", "place"), right.select("account", "place"), edges)
    return (pairs.join(left.select(F.col("account").alias("a_account"), F.col("serv_addr").alias("sewer_addr")), "a_account")
            .join(right.select(F.col("account").alias("b_account"), F.col("serv_addr").alias("water_addr")), "b_account")
            .select(F.col("a_account.cust_no").alias("sewer_cust_no"), F.col("a_account.cust_sequence").alias("sewer_cust_sequence"),
                    F.col("b_account.cust_no").alias("water_cust_no"), F.col("b_account.cust_sequence").alias("water_cust_sequence"),
                    "distance", "sewer_addr", "water_addr"))
