"""DuckDB SQL fragments shared by the plans' SQL statements."""

EXPLODED_ITEMS_TEMPLATE = """(
    SELECT *, item.order_item_id AS item_id, item.order_item_product_id AS product_id,
           item.order_item_quantity AS quantity, item.order_item_product_price AS price,
           item.order_item_subtotal AS subtotal
    FROM (SELECT *, unnest(line_items) AS item FROM {documents})
)"""

DOC_ITEMS = EXPLODED_ITEMS_TEMPLATE.format(documents="order_docs")

HEADER_COLUMNS = (
    "order_id, customer_id, customer_fname, customer_lname, city, state, pincode"
)
FLAT_COLUMNS = "order_id, customer_id, city, state, pincode, item_id, product_id, quantity, price, subtotal"

MEASURES = """count(DISTINCT order_id) AS orders_placed, count(item_id) AS products_purchased,
    sum(subtotal::DOUBLE) AS amount_spent"""

SUMMED_MEASURES = """sum(orders_placed)::BIGINT AS orders_placed,
    sum(products_purchased)::BIGINT AS products_purchased, sum(amount_spent) AS amount_spent"""

SELECT_WITH_FLOAT_AMOUNT = "SELECT * REPLACE (amount_spent::FLOAT AS amount_spent) FROM"

BATCH_TOTALS = (
    f"(SELECT batch_no, customer_id, {MEASURES} FROM {DOC_ITEMS} GROUP BY ALL)"
)

MIDDLE_BATCH = """(
    SELECT quantile_disc(batch_no, 0.5) FROM (SELECT DISTINCT batch_no FROM order_docs)
)"""


def cents(amount: str) -> str:
    return f"TRY_CAST(round({amount}::DOUBLE * 100) AS BIGINT)"


def _json_bigint_sql(value: str) -> str:
    return f"if(json_type({value}) IN ('BIGINT', 'UBIGINT'), TRY_CAST({value} AS BIGINT), NULL)"


def _json_float_sql(value: str) -> str:
    is_number = f"json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
    return f"if({is_number}, TRY_CAST(({value})::VARCHAR AS FLOAT), NULL)"


def json_item_sql(value: str) -> str:
    return f"""if(json_type({value}) = 'OBJECT', struct_pack(
        order_item_id := {_json_bigint_sql(f"({value} -> 'order_item_id')")},
        order_item_product_id := {_json_bigint_sql(f"({value} -> 'order_item_product_id')")},
        order_item_quantity := {_json_bigint_sql(f"({value} -> 'order_item_quantity')")},
        order_item_product_price := {_json_float_sql(f"({value} -> 'order_item_product_price')")},
        order_item_subtotal := {_json_float_sql(f"({value} -> 'order_item_subtotal')")}
    ), NULL)"""


def _json_items_sql(key: str) -> str:
    elements = f"json_extract(doc, '$.{key}[*]')"
    invalid_elements = (
        f"[1 FOR e IN {elements} IF json_type(e) NOT IN ('OBJECT', 'NULL')]"
    )
    is_item_array = (
        f"json_type(doc -> '{key}') = 'ARRAY' AND len({invalid_elements}) = 0"
    )
    return (
        f"CASE WHEN {is_item_array} THEN [{json_item_sql('e')} FOR e IN {elements}] END"
    )


FEED_LINES = f"""(
    SELECT *, trim(raw_line, ' ' || chr(9)) = '' AS blank,
           {_json_bigint_sql("(doc -> 'order_id')")} AS order_id,
           {_json_bigint_sql("(doc -> 'customer_id')")} AS customer_id,
           doc ->> 'customer_fname' AS customer_fname, doc ->> 'customer_lname' AS customer_lname,
           doc ->> 'city' AS city, doc ->> 'state' AS state,
           {_json_bigint_sql("(doc -> 'pincode')")} AS pincode,
           {_json_items_sql("line_items")} AS line_items, {_json_items_sql("line_iems")} AS line_iems
    FROM (
        SELECT *, if(json_type(TRY_CAST(raw_line AS JSON)) = 'OBJECT', raw_line, NULL)::JSON AS doc
        FROM order_feed
    )
)"""

REPAIRED_LINES = f"""(
    SELECT * REPLACE (coalesce(line_items, line_iems) AS line_items),
           CASE WHEN line_items IS NOT NULL THEN 'line_items'
                WHEN line_iems IS NOT NULL THEN 'line_iems' END AS items_key
    FROM {FEED_LINES}
)"""

FEED_ITEMS = EXPLODED_ITEMS_TEMPLATE.format(documents=FEED_LINES)
REPAIRED_ITEMS = EXPLODED_ITEMS_TEMPLATE.format(documents=REPAIRED_LINES)
