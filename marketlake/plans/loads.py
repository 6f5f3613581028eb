"""Load plans: turn raw extracts into the nine typed tables.

Every raw row receives a fate, in the order each table's rules apply:

* ``blank``     - product with no category (NULL, missing token or empty text);
* ``orphan``    - a referenced parent was not loaded (``_missing`` names which);
* ``duplicate`` - a later record of the same person or review id;
* ``invalid``   - a value does not fit the declared type (``_problems`` lists
  the failing columns with their raw values); such rows go to a quarantine;
* ``loaded``    - stored.

The annotated frame is one Spark plan per table, so the stored rows, the
quarantine and the audit counts all come from the same logic.  Children are
matched against their parents' loaded rows, so removals propagate.  Orphans and
invalid rows keep their raw values (``_raw``), so nobody has to look them up again.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import (
    decimal_text,
    is_valid_prefix,
    measure_to_int,
    money_cents,
    null_if_missing,
    whole_units,
)
from marketlake.functions.text import padded_prefix
from marketlake.model import (
    MISSING_TOKENS,
    NON_NEGATIVE_RULES,
    PREFIX_COLUMN,
    PRIMARY_KEYS,
    PROBLEM_TYPE,
    PRODUCT_MEASURES,
    RANGE_RULES,
    SCHEMAS,
    TEXT_LIMITS,
    UNREADABLE,
    column_names,
)
from marketlake.operators.keys import Exceptions, assert_key, flag_parent, mark_first
from marketlake.sources.extracts import SEQ

FATE = "_fate"
PROBLEMS = "_problems"
MISSING = "_missing"
RAW = "_raw"
LOADED, BLANK, ORPHAN, DUPLICATE, INVALID = "loaded", "blank", "orphan", "duplicate", "invalid"


def _problem(cond: Column, column: str, raw_text: Column) -> Column:
    return F.when(cond, F.struct(F.lit(column).alias("column"), raw_text.alias("value")))


def _problems(items: list[Column]) -> Column:
    if not items:
        return F.lit(None).cast(PROBLEM_TYPE)
    return F.array_compact(F.array(*items))


def _has_problem() -> Column:
    return F.coalesce(F.size(PROBLEMS) > 0, F.lit(False))


def _fate(*steps: tuple[Column, str]) -> Column:
    expr = None
    for cond, fate in steps:
        expr = F.when(cond, F.lit(fate)) if expr is None else expr.when(cond, F.lit(fate))
    return expr.otherwise(F.lit(LOADED))


def _finish(df: DataFrame, table: str, fate: Column, missing: Column | None = None) -> DataFrame:
    """Stored columns in order, then the annotation columns."""
    seq = F.col(SEQ) if SEQ in df.columns else F.lit(None).cast("struct<file:string,row:bigint>")
    miss = missing if missing is not None else F.lit(None).cast("string")
    return df.select(*column_names(table), seq.alias(SEQ), fate.alias(FATE), miss.alias(MISSING), F.col(PROBLEMS),
                     F.when(fate.isin(ORPHAN, INVALID), F.col(RAW)).alias(RAW))


def _raw_only(df: DataFrame, needed: Column) -> DataFrame:
    """Drops the raw values of rows that aren't ``needed``, before they travel."""
    return df.withColumn(RAW, F.when(needed, F.col(RAW)))


def _length_problems(table: str) -> list[Column]:
    """Problems for text longer than its limit; reported with the raw value.

    A missing token is never longer than any limit, so the raw length decides.
    """
    return [_problem(F.length(c) > n, c, F.col(c)) for c, n in TEXT_LIMITS.get(table, {}).items()]


def _rule_problems(raw: DataFrame, table: str, typed: Mapping[str, Column]) -> list[Column]:
    """Problems for values to be stored that break a declared value rule; NULL passes."""
    doubles = {name for name, kind in raw.dtypes if kind == "double"}
    out = []
    for r in NON_NEGATIVE_RULES + RANGE_RULES:
        if r.table == table:
            broken = typed[r.column] < r.low if r.high is None else ~typed[r.column].between(r.low, r.high)
            out.append(_problem(broken, r.column, decimal_text(r.column) if r.column in doubles else F.col(r.column).cast("string")))
    return out


def _cleaned(raw: DataFrame, table: str, token_cols, extra: dict[str, Column] | None = None,
             problems: list[Column] | None = None) -> DataFrame:
    """One projection: tokens to NULL in ``token_cols``, typed replacements in ``extra``, and the problem list.

    Every expression reads the raw columns, so problems report raw values.
    Values that the reader of the extract could not type are problems too.
    """
    extra = extra or {}
    out = []
    for c in raw.columns:
        if c in extra:
            out.append(extra[c].alias(c))
        elif c in token_cols:
            out.append(null_if_missing(c).alias(c))
        else:
            out.append(F.col(c))
    probs = _length_problems(table) + (problems or [])
    found = _problems(probs)
    if UNREADABLE in raw.columns:
        found = F.concat(F.coalesce(found, F.array().cast(PROBLEM_TYPE)), F.coalesce(UNREADABLE, F.array().cast(PROBLEM_TYPE)))
    return raw.select(*out, found.alias(PROBLEMS), F.struct(*[c for c in raw.columns if c != SEQ]).alias(RAW))


def _located(raw: DataFrame, table: str) -> DataFrame:
    """Sellers, customers, geolocation: tokens to NULL, padded prefix, prefix and length checks."""
    prefix = PREFIX_COLUMN[table]
    text_cols = [c for c, t in SCHEMAS[table] if t == "string"]
    padded = padded_prefix(prefix)
    bad_prefix = _problem(padded.isNotNull() & ~is_valid_prefix(padded), prefix, F.col(prefix))
    return _cleaned(raw, table, text_cols, {prefix: padded}, [bad_prefix])


def annotate_categories(raw: DataFrame) -> DataFrame:
    """Category lookup: missing tokens to NULL, names up to 64 characters."""
    df = _cleaned(raw, "categories", column_names("categories"))
    return _finish(df, "categories", _fate((_has_problem(), INVALID)))


def annotate_sellers(raw: DataFrame) -> DataFrame:
    """Sellers: padded prefix, missing tokens to NULL, city and state lengths."""
    return _finish(_located(raw, "sellers"), "sellers", _fate((_has_problem(), INVALID)))


def annotate_customers(raw: DataFrame, exceptions: Exceptions | None = None) -> DataFrame:
    """Customers: as sellers, then only the first valid record per person in file order."""
    df = _raw_only(_located(raw, "customers"), _has_problem())
    df = mark_first(df, "customer_unique_id", SEQ, ~_has_problem(), exceptions=exceptions)
    return _finish(df, "customers", _fate((_has_problem(), INVALID), (F.col("_first") == F.lit(False), DUPLICATE)))


def valid_customer_records(customers_annotated: DataFrame) -> DataFrame:
    """Every valid customer record (kept or deduplicated): maps customer_id to its person.

    Its customer_id column is the set of keys offered to the orders load.
    """
    return customers_annotated.filter(F.col(FATE) != INVALID).select(*column_names("customers"))


def annotate_geolocation(raw: DataFrame) -> DataFrame:
    """Location samples: padded prefix, tokens, lengths; coordinates and repeats kept."""
    return _finish(_located(raw, "geolocation"), "geolocation", _fate((_has_problem(), INVALID)))


def annotate_products(raw: DataFrame, categories: DataFrame, rules: bool = False,
                      exceptions: Exceptions | None = None) -> DataFrame:
    """Products: blank categories, unknown categories, then measures that do not fit int.

    Here and below, ``rules`` also makes rows invalid that break a declared value rule, and
    ``exceptions`` lets whole rows stay in place while keys are checked.
    """
    measures = {m: measure_to_int(m) for m in PRODUCT_MEASURES}
    problems = [_problem(measures[m].isNull(), m, decimal_text(m)) for m in PRODUCT_MEASURES]
    problems += _rule_problems(raw, "products", measures) if rules else []
    df = _cleaned(raw, "products", (), measures, problems)
    df = flag_parent(df, "product_category_name", categories, "product_category_name", "_has_category", exceptions)
    cat = F.col("product_category_name")
    blank = cat.isNull() | cat.isin(list(MISSING_TOKENS))
    fate = _fate((blank, BLANK), (~F.col("_has_category"), ORPHAN), (_has_problem(), INVALID))
    return _finish(df, "products", fate, F.when(~blank & ~F.col("_has_category"), F.lit("category")))


def annotate_orders(raw: DataFrame, customer_records: DataFrame, exceptions: Exceptions | None = None) -> DataFrame:
    """Orders: tokens to NULL, orders of customers never offered dropped, status length."""
    df = _cleaned(raw, "orders", ("order_id", "customer_id", "order_status"))
    df = flag_parent(df, "customer_id", customer_records, "customer_id", "_has_customer", exceptions)
    fate = _fate((~F.col("_has_customer"), ORPHAN), (_has_problem(), INVALID))
    return _finish(df, "orders", fate, F.when(~F.col("_has_customer"), F.lit("customer")))


def annotate_order_items(raw: DataFrame, orders: DataFrame, products: DataFrame, sellers: DataFrame,
                         rules: bool = False, exceptions: Exceptions | None = None) -> DataFrame:
    """Items: need a loaded order, product and seller; money as exact cents."""
    typed = {"price": money_cents("price"), "freight_value": money_cents("freight_value"),
             "order_item_id": F.col("order_item_id").try_cast("smallint")}
    problems = [_problem(F.col(m).isNotNull() & typed[m].isNull(), m, decimal_text(m)) for m in ("price", "freight_value")]
    problems.append(_problem(F.col("order_item_id").isNotNull() & typed["order_item_id"].isNull(), "order_item_id",
                             F.col("order_item_id").cast("string")))
    problems += _rule_problems(raw, "order_items", typed) if rules else []
    df = _cleaned(raw, "order_items", (), typed, problems)
    df = flag_parent(df, "order_id", orders, "order_id", "_has_order", exceptions)
    df = flag_parent(df, "product_id", products, "product_id", "_has_product", exceptions)
    df = flag_parent(df, "seller_id", sellers, "seller_id", "_has_seller", exceptions)
    orphan = ~(F.col("_has_order") & F.col("_has_product") & F.col("_has_seller"))
    missing = F.concat_ws("+", F.when(~F.col("_has_order"), F.lit("order")), F.when(~F.col("_has_product"), F.lit("product")),
                          F.when(~F.col("_has_seller"), F.lit("seller")))
    return _finish(df, "order_items", _fate((orphan, ORPHAN), (_has_problem(), INVALID)), F.when(orphan, missing))


def annotate_payments(raw: DataFrame, orders: DataFrame, rules: bool = False, keep_cents: bool = False,
                      exceptions: Exceptions | None = None) -> DataFrame:
    """Payments: need a loaded order; amounts rounded to whole units that fit smallint, or kept as exact cents."""
    typed = {"payment_value": money_cents("payment_value") if keep_cents else whole_units("payment_value"),
             "payment_installments": F.col("payment_installments").try_cast("smallint"),
             "payment_sequential": F.col("payment_sequential").try_cast("smallint")}
    problems = [_problem(F.col("payment_value").isNotNull() & typed["payment_value"].isNull(), "payment_value",
                         decimal_text("payment_value"))]
    for c in ("payment_installments", "payment_sequential"):
        problems.append(_problem(F.col(c).isNotNull() & typed[c].isNull(), c, F.col(c).cast("string")))
    problems += _rule_problems(raw, "payments", typed) if rules else []
    df = _cleaned(raw, "payments", ("order_id", "payment_type"), typed, problems)
    df = flag_parent(df, "order_id", orders, "order_id", "_has_order", exceptions)
    fate = _fate((~F.col("_has_order"), ORPHAN), (_has_problem(), INVALID))
    return _finish(df, "payments", fate, F.when(~F.col("_has_order"), F.lit("order")))


def annotate_reviews(raw: DataFrame, orders: DataFrame, rules: bool = False, exceptions: Exceptions | None = None) -> DataFrame:
    """Reviews: need a loaded order; then first row per review id in file order; title length."""
    typed = {"review_score": F.col("review_score").try_cast("smallint")}
    problems = [_problem(F.col("review_score").isNotNull() & typed["review_score"].isNull(), "review_score",
                         F.col("review_score").cast("string"))]
    problems += _rule_problems(raw, "reviews", typed) if rules else []
    df = _cleaned(raw, "reviews", ("review_id", "order_id", "review_comment_title", "review_comment_message"), typed, problems)
    df = flag_parent(df, "order_id", orders, "order_id", "_has_order", exceptions)
    df = _raw_only(df, ~F.col("_has_order") | _has_problem())
    df = mark_first(df, "review_id", SEQ, F.col("_has_order"), exceptions=exceptions)
    fate = _fate((~F.col("_has_order"), ORPHAN), (F.col("_first") == F.lit(False), DUPLICATE), (_has_problem(), INVALID))
    return _finish(df, "reviews", fate, F.when(~F.col("_has_order"), F.lit("order")))


def stored(annotated: DataFrame, table: str) -> DataFrame:
    """The rows a load stores, with exactly the table's columns."""
    return annotated.filter(F.col(FATE) == LOADED).select(*column_names(table))


def quarantined_raw(annotated: DataFrame) -> DataFrame:
    """Quarantined rows as they stood in the extract, with the failing columns and their raw values."""
    return annotated.filter(F.col(FATE) == INVALID).select(f"{RAW}.*", PROBLEMS).drop(UNREADABLE)


def orphaned_raw(annotated: DataFrame) -> DataFrame:
    """Rows without a parent as they stood in the extract, with their place in file order."""
    return annotated.filter(F.col(FATE) == ORPHAN).select(SEQ, f"{RAW}.*")


def quarantined(annotated: DataFrame, table: str) -> DataFrame:
    """Rows quarantined for values that do not fit, with the failing columns and raw values."""
    return annotated.filter(F.col(FATE) == INVALID).select(*column_names(table), PROBLEMS)


def check_keys(table: str, loaded: DataFrame) -> None:
    """Fail when the stored rows repeat a primary key or hold a NULL key."""
    if table in PRIMARY_KEYS:
        assert_key(loaded, PRIMARY_KEYS[table], table)


def annotate_table(table: str, raw: Mapping[str, DataFrame], parents: Mapping[str, DataFrame], rules: bool = False,
                   exceptions: Exceptions | None = None) -> DataFrame:
    """Annotated plan of one table.

    ``parents`` holds the loaded parent tables this table checks against, plus
    ``customer_records`` (valid customer records, the offered keys) for orders.
    """
    r = raw[table]
    if table == "categories":
        return annotate_categories(r)
    if table == "sellers":
        return annotate_sellers(r)
    if table == "customers":
        return annotate_customers(r, exceptions)
    if table == "geolocation":
        return annotate_geolocation(r)
    if table == "products":
        return annotate_products(r, parents["categories"], rules, exceptions)
    if table == "orders":
        return annotate_orders(r, parents["customer_records"], exceptions)
    if table == "order_items":
        return annotate_order_items(r, parents["orders"], parents["products"], parents["sellers"], rules, exceptions)
    if table == "payments":
        return annotate_payments(r, parents["orders"], rules, exceptions=exceptions)
    if table == "reviews":
        return annotate_reviews(r, parents["orders"], rules, exceptions)
    raise KeyError(table)


def audit_row(annotated: DataFrame) -> list[Column]:
    """Aggregates of one annotated table: rows read and rows per fate."""
    f = F.col(FATE)
    return [
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(f == BLANK).alias("blank"),
        F.count_if(f == ORPHAN).alias("orphans"),
        F.count_if(f == DUPLICATE).alias("duplicates"),
        F.count_if(f == INVALID).alias("invalid"),
        F.count_if(f == LOADED).alias("loaded"),
    ]


# Stored rows directly ---------------------------------------------------------
#
# Reports need only the rows a load stores.  These plans apply the same
# cleaning and validity rules as the annotated plans above, but match parents
# with left-semi joins and drop rows as early as possible, so Spark scans,
# shuffles and joins less than a plan that labels every row.

def _semi(df: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    keys = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull())
    return df.join(keys, column, "left_semi")


def _valid(df: DataFrame) -> DataFrame:
    return df.filter(~_has_problem())


def first_wins(df: DataFrame, key: str) -> DataFrame:
    """Rows with a NULL key plus the first row per key in file order."""
    from marketlake.operators.keys import first_in_order

    firsts = first_in_order(df, key, SEQ)
    return df.filter(F.col(key).isNull()).unionByName(df.join(firsts, [key, SEQ], "left_semi"))


def customer_records_direct(raw: DataFrame) -> DataFrame:
    """Valid customer records (the offered keys), straight from the raw extract."""
    return _valid(_located(raw, "customers")).select(*column_names("customers"))


def stored_direct(table: str, raw: Mapping[str, DataFrame], parents: Mapping[str, DataFrame]) -> DataFrame:
    """The rows a load stores for ``table``, equal to ``stored(annotate_table(...))``."""
    r = raw[table]
    cols = column_names(table)
    if table in ("categories",):
        return _valid(_cleaned(r, "categories", cols)).select(*cols)
    if table in ("sellers", "geolocation"):
        return _valid(_located(r, table)).select(*cols)
    if table == "customers":
        return first_wins(_valid(_located(r, "customers")), "customer_unique_id").select(*cols)
    if table == "products":
        measures = {m: measure_to_int(m) for m in PRODUCT_MEASURES}
        problems = [_problem(measures[m].isNull(), m, F.lit(None).cast("string")) for m in PRODUCT_MEASURES]
        cat = F.col("product_category_name")
        df = r.filter(cat.isNotNull() & ~cat.isin(list(MISSING_TOKENS)))
        df = _semi(df, "product_category_name", parents["categories"], "product_category_name")
        return _valid(_cleaned(df, "products", (), measures, problems)).select(*cols)
    if table == "orders":
        df = _cleaned(r, "orders", ("order_id", "customer_id", "order_status"))
        return _valid(_semi(df, "customer_id", parents["customer_records"], "customer_id")).select(*cols)
    if table == "order_items":
        df = _semi(r, "order_id", parents["orders"], "order_id")
        df = _semi(df, "product_id", parents["products"], "product_id")
        df = _semi(df, "seller_id", parents["sellers"], "seller_id")
        typed = {"price": money_cents("price"), "freight_value": money_cents("freight_value"),
                 "order_item_id": F.col("order_item_id").try_cast("smallint")}
        problems = [_problem(F.col(c).isNotNull() & typed[c].isNull(), c, F.lit(None).cast("string")) for c in typed]
        return _valid(_cleaned(df, "order_items", (), typed, problems)).select(*cols)
    if table == "payments":
        typed = {"payment_value": whole_units("payment_value"),
                 "payment_installments": F.col("payment_installments").try_cast("smallint"),
                 "payment_sequential": F.col("payment_sequential").try_cast("smallint")}
        problems = [_problem(F.col(c).isNotNull() & typed[c].isNull(), c, F.lit(None).cast("string")) for c in typed]
        df = _cleaned(r, "payments", ("order_id", "payment_type"), typed, problems)
        return _valid(_semi(df, "order_id", parents["orders"], "order_id")).select(*cols)
    if table == "reviews":
        typed = {"review_score": F.col("review_score").try_cast("smallint")}
        problems = [_problem(F.col("review_score").isNotNull() & typed["review_score"].isNull(), "review_score",
                             F.lit(None).cast("string"))]
        df = _cleaned(r, "reviews", ("review_id", "order_id", "review_comment_title", "review_comment_message"), typed, problems)
        df = _semi(df, "order_id", parents["orders"], "order_id")
        return _valid(first_wins(df, "review_id")).select(*cols)
    raise KeyError(table)
