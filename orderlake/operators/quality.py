"""Data-quality checks over the bronze tables and the change log."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.dates import business_date
from orderlake.functions.hashing import row_hash
from orderlake.functions.jsonvalue import variant_text
from orderlake.functions.text import integer_text, largest_discount
from orderlake.operators.events import last_version_per_key
from orderlake.operators.orders import current_rows
from orderlake.schemas import ENTITIES
from orderlake.session import checkpoint_root

TEXT_TYPES = ("string", "varchar", "char")
ORDERS_TABLE = ENTITIES["orders"].table


def _stacked(table_name: str, counts: Mapping[str, Column], df: DataFrame) -> DataFrame:
    """One aggregation pass computing every rule count, unpivoted to (table_name, rule, violations)."""
    row = df.agg(*[c.cast("bigint").alias(name) for name, c in counts.items()])
    return row.select(F.lit(table_name).alias("table_name"), F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(name).alias("violations")) for name in counts])).alias("r")
    ).select("table_name", "r.rule", F.coalesce("r.violations", F.lit(0)).alias("violations"))


def verify_row_hashes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows (repeats kept) whose stored row hash is missing or differs from the recomputed one."""
    out = None
    for entity, df in tables.items():
        e = ENTITIES[entity]
        computed = row_hash(list(e.business_columns))
        part = (df.select(F.lit(e.table).alias("table_name"), F.col(e.key).alias("key_value"),
                          F.col("_row_hash").alias("stored_hash"), computed.alias("computed_hash"))
                .where(F.col("stored_hash").isNull() | (F.col("stored_hash") != F.col("computed_hash"))))
        out = part if out is None else out.unionByName(part)
    return out


def column_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: rows, nulls, exact distinct non-null values, text lengths in characters."""
    out = None
    for entity, df in tables.items():
        e = ENTITIES[entity]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        text_cols = {f.name for f in df.schema.fields if f.dataType.typeName() in TEXT_TYPES}
        for c in df.columns:
            aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"),
                     F.countDistinct(c).alias(f"{c}__distinct")]
            if c in text_cols:
                aggs += [F.min(F.length(c)).alias(f"{c}__min"), F.max(F.length(c)).alias(f"{c}__max")]
        row = df.agg(*aggs)
        entries = [F.struct(
            F.lit(c).alias("column_name"), F.col(f"{c}__nulls").alias("nulls"),
            F.col(f"{c}__distinct").alias("distinct_values"),
            (F.col(f"{c}__min") if c in text_cols else F.lit(None).cast("int")).alias("min_length"),
            (F.col(f"{c}__max") if c in text_cols else F.lit(None).cast("int")).alias("max_length"))
            for c in df.columns]
        part = row.select(F.lit(e.table).alias("table_name"), F.col("_rows").alias("rows"),
                          F.explode(F.array(*entries)).alias("p")).select(
            "table_name", "p.column_name", "rows", F.col("p.nulls").cast("bigint").alias("nulls"),
            F.col("p.distinct_values").cast("bigint").alias("distinct_values"),
            F.col("p.min_length").cast("int").alias("min_length"), F.col("p.max_length").cast("int").alias("max_length"))
        out = part if out is None else out.unionByName(part)
    return out


def check_order_quality(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Violation counts of the hash, duplicate, date, pricing and reference rules (zeros included)."""
    out = []
    needed = {"orders": ["date", "customer_id", "shipping_id", "product_id", "quantity", "item_price", "subtotal",
                         "discount", "total_amount"],
              "payments": ["date", "order_id"]}
    current = {e: current_rows(df, e, needed.get(e, ["date"])) for e, df in tables.items()}
    for entity, df in tables.items():
        e = ENTITIES[entity]
        computed = row_hash(list(e.business_columns))
        stored = F.col("_row_hash")
        base = _stacked(e.table, {
            "hash_mismatch": F.count_if(stored.isNull() | (stored != computed)),
            "rows": F.count(F.lit(1))}, df)
        distinct = df.distinct().agg(F.count(F.lit(1)).alias("d"))
        out.append((entity, base, distinct))
    results = []
    for entity, base, distinct in out:
        e = ENTITIES[entity]
        rows = base.where(F.col("rule") == "rows").select("table_name", F.col("violations").alias("_n"))
        dup = rows.join(distinct.withColumn("table_name", F.lit(e.table)), "table_name").select(
            "table_name", F.lit("exact_duplicate").alias("rule"), (F.col("_n") - F.col("d")).alias("violations"))
        results.append(base.where(F.col("rule") == "hash_mismatch"))
        results.append(dup)
        results.append(_stacked(e.table, {"bad_date": F.count_if(business_date("date").isNull())}, current[entity]))

    o = current["orders"]
    ints = {c: integer_text(c) for c in ("quantity", "item_price", "subtotal", "discount", "total_amount")}
    all_int = F.lit(True)
    for c in ints.values():
        all_int = all_int & c.isNotNull()
    q, p, s, d, t = (ints[c] for c in ("quantity", "item_price", "subtotal", "discount", "total_amount"))
    cust = current["customer"].select(F.col("customer_id").alias("_c"))
    prod = current["product"].select(F.col("product_id").alias("_p"))
    ship = current["shipping"].select(F.col("shipping_id").alias("_s"))
    pay_orders = current["payments"].where(F.col("order_id").isNotNull()).select(
        F.col("order_id").alias("_o")).distinct()
    refs = (o.join(cust, o["customer_id"] == cust["_c"], "left")
            .join(prod, o["product_id"] == prod["_p"], "left")
            .join(ship, o["shipping_id"] == ship["_s"], "left")
            .join(pay_orders, o["order_id"] == pay_orders["_o"], "left"))
    results.append(_stacked(ORDERS_TABLE, {
        "non_integer": F.count_if(~all_int),
        "bad_quantity": F.count_if((q < 1) | (q > 5)),
        "subtotal_mismatch": F.count_if(all_int & (s != F.try_multiply(q, p))),
        "discount_over_cap": F.count_if(all_int & ((d < 0) | (d > largest_discount(s)))),
        "total_mismatch": F.count_if(all_int & (t != s - d)),
        "null_customer": F.count_if(F.col("customer_id").isNull()),
        "orphan_customer": F.count_if(F.col("customer_id").isNotNull() & F.col("_c").isNull()),
        "orphan_product": F.count_if(F.col("product_id").isNotNull() & F.col("_p").isNull()),
        "orphan_shipping": F.count_if(F.col("shipping_id").isNotNull() & F.col("_s").isNull()),
        "no_payment": F.count_if(F.col("_o").isNull()),
    }, refs))
    order_ids = o.select(F.col("order_id").alias("_oid"))
    pays = current["payments"].join(order_ids, F.col("order_id") == F.col("_oid"), "left")
    results.append(_stacked(ENTITIES["payments"].table, {
        "orphan_order": F.count_if(F.col("order_id").isNull() | F.col("_oid").isNull())}, pays))
    final = results[0]
    for r in results[1:]:
        final = final.unionByName(r)
    return final



def reconcile_log_with_source(events: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Keys per table whose rebuilt log state equals, differs from, or is missing in the source."""
    checkpoint_root(events.sparkSession)
    # The rebuilt state is compared table by table: materialise it once instead of re-parsing the log per table.
    last = last_version_per_key(events).where(F.col("op") != "d").select(
        "table_name", "key_value", "after").checkpoint(eager=True)
    out = None
    for entity, df in tables.items():
        e = ENTITIES[entity]
        biz = list(e.business_columns)
        log = last.where(F.col("table_name") == e.table).select(
            F.col("key_value").alias("_k"),
            F.struct(*[variant_text(F.try_element_at("after", F.lit(c))).alias(c) for c in biz]).alias("_log"))
        src = current_rows(df, entity, biz).select(
            F.col(e.key).alias("_k"), F.struct(*[F.col(c).cast("string").alias(c) for c in biz]).alias("_src"))
        j = log.join(src, "_k", "full_outer")
        status = (F.when(F.col("_src").isNull(), F.lit("only_in_log"))
                  .when(F.col("_log").isNull(), F.lit("only_in_source"))
                  .when(F.col("_log").eqNullSafe(F.col("_src")), F.lit("equal"))
                  .otherwise(F.lit("different")))
        part = (j.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("keys"))
                .select(F.lit(e.table).alias("table_name"), "status", "keys"))
        out = part if out is None else out.unionByName(part)
    return out
