"""SQL fragments shared by the DuckDB reference queries.

Constants are deliberately duplicated rather than imported from the library, so that an incorrect
rule cannot affect both results and go undetected when they are compared.
"""

from collections.abc import Callable, Iterable

LABEL_COLUMNS = ("item", "payment_method", "location")
AMOUNT_COLUMNS = ("quantity", "price_per_unit", "total_spent")
VALUE_COLUMNS = (
    "item",
    *AMOUNT_COLUMNS,
    "payment_method",
    "location",
    "transaction_date",
)
FIELDS = ("transaction_id", *VALUE_COLUMNS)
ALL_FIELDS = ", ".join(FIELDS)

HAS_KNOWN_DATE = "coalesce(transaction_date <> DATE '1900-01-01', false)"
UNITS = "sum(quantity)::BIGINT"
REVENUE = "sum(total_spent)::DECIMAL(20,2)"

ORDER_SIZE = (
    "if(quantity > 0, ['Single', 'Small', 'Small', 'Large', 'Large'][quantity], NULL)"
)

# Maps each core menu item to its category.
CATEGORY = """MAP {
    'Tea': 'Drinks', 'Smoothie': 'Drinks', 'Juice': 'Drinks', 'Coffee': 'Drinks',
    'Salad': 'Food', 'Sandwich': 'Food', 'Cake': 'Desserts', 'Cookie': 'Desserts'}[item]"""

MEETS_TABLE_CONSTRAINTS = """coalesce(transaction_id <> '' AND greatest(
    length(transaction_id), length(item), length(payment_method), length(location)) <= 20, false)"""


def each(
    names: Iterable[str], template: Callable[[str], str], separator: str = ", "
) -> str:
    """Apply ``template`` to each name and join the results with ``separator``."""
    return separator.join(map(template, names))


def trimmed(expr: str) -> str:
    """Trim leading and trailing spaces. DuckDB's default trim() also strips non-breaking spaces."""
    return f"trim({expr}, ' ')"


def normalize_text(expr: str) -> str:
    """Trim a string and convert missing-value markers to null."""
    trimmed_expr = trimmed(expr)
    return f"(CASE WHEN lower({trimmed_expr}) NOT IN ('', 'error', 'unknown') THEN {trimmed_expr} END)"


def is_known_label(label: str) -> str:
    """Build a predicate that is true when a label is neither null nor a placeholder."""
    return f"coalesce({label} NOT IN ('Unknown', 'Unspecified'), false)"


def label_or_unknown(label: str) -> str:
    """Replace a null or placeholder label with 'Unknown'."""
    return f"if({is_known_label(label)}, {label}, 'Unknown')"


def parse_decimal(expr: str) -> str:
    """Parse plain decimal notation as DECIMAL(10,2). Anything else becomes null."""
    is_plain_decimal = f"regexp_full_match({expr}, '-?[0-9]+([.][0-9]+)?')"
    return f"(CASE WHEN {is_plain_decimal} THEN try_cast({expr} AS DECIMAL(10,2)) END)"


def date(
    expr: str,
    pattern: str = "([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})",
    replacement: str = r"\3-\1-\2",
) -> str:
    """Parse a date matching ``pattern``, or yield null. ``replacement`` rewrites it as ISO."""
    iso_date = f"regexp_replace({expr}, '{pattern}', '{replacement}')"
    return f"""(CASE WHEN regexp_full_match({expr}, '{pattern}') AND {iso_date} NOT LIKE '0000-%'
        THEN try_cast({iso_date} AS DATE) END)"""


def parse_date_by_format(expr: str) -> dict[str, str]:
    """Return a parsing expression for each of the four date formats, keyed by format name."""
    return {
        "month_first": date(expr),
        "iso": date(expr, "([0-9]{4})-([0-9]{2})-([0-9]{2})", r"\1-\2-\3"),
        "dotted": date(expr, "([0-9]{1,2})[.]([0-9]{1,2})[.]([0-9]{4})", r"\3-\2-\1"),
        "short_year": date(expr, "([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})", r"20\3-\1-\2"),
    }


def exact_divide(dividend: str, divisor: str, scale: int = 6) -> str:
    """Divide and round exactly. DuckDB's built-in decimal division uses floating point."""
    a, b = (
        f"(({operand})::DECIMAL(30,6) * 1000000)::HUGEINT"
        for operand in (dividend, divisor)
    )
    magnitude = f"(2 * abs({a}) * {10**scale} + abs({b})) // nullif(2 * abs({b}), 0)"
    return f"((sign({a}) * sign({b}) * ({magnitude}))::DECIMAL(24,0) * {10**-scale:.{scale}f})"


def trim_rows(table: str) -> str:
    """Trim all eight raw sales columns."""
    return f"(SELECT * REPLACE ({each(FIELDS, lambda c: f'{trimmed(c)} AS {c}')}) FROM {table})"


def nullify_marker_fields(table: str) -> str:
    """Trim raw sales and convert missing-value markers to null in the non-key columns."""
    value_exprs = each(VALUE_COLUMNS, lambda c: f"{normalize_text(c)} AS {c}")
    return f"(SELECT * REPLACE ({value_exprs}) FROM {trim_rows(table)})"


def parse_rows(table: str, date_expr: str = date("transaction_date")) -> str:
    """Normalize raw sales and parse the amount and date columns."""
    amount_exprs = each(AMOUNT_COLUMNS, lambda c: f"{parse_decimal(c)} AS {c}")
    return f"(SELECT * REPLACE ({amount_exprs}, {date_expr} AS transaction_date) FROM {nullify_marker_fields(table)})"


def repair_rows(parsed_table: str) -> str:
    """Add each repair rule's output as a column suffixed with the rule number, e.g. ``price_4``."""
    return f"""(
    WITH rule_1 AS (
        SELECT *,
            coalesce(price_per_unit, CASE lower(item)
                WHEN 'coffee' THEN 2 WHEN 'cookie' THEN 1 WHEN 'salad' THEN 5 WHEN 'tea' THEN 1.5
            END)::DECIMAL(20,2) AS price_1,
            coalesce(item, {_item_for_price("price_per_unit")}) AS item_1
        FROM {parsed_table}),
    rule_2 AS (SELECT *, coalesce(total_spent, quantity * price_1) AS total_2 FROM rule_1),
    rule_3 AS (
        SELECT *, coalesce(quantity, {exact_divide("total_2", "price_1")}) AS quantity_3 FROM rule_2),
    rule_4 AS (
        SELECT *, coalesce(price_1, {exact_divide("total_2", "quantity_3")}) AS price_4 FROM rule_3),
    rule_5 AS (
        SELECT *, coalesce(
            item_1, {_item_for_price("price_4")}, CASE WHEN price_4 NOT IN (3, 4) THEN 'Salad' END
        ) AS item_5
        FROM rule_4),
    rule_6 AS (
        SELECT *, coalesce(price_4, CASE WHEN quantity_3 IS NULL AND total_2 IS NOT NULL THEN
            CASE lower(item_5) WHEN 'cake' THEN 3 WHEN 'sandwich' THEN 4 WHEN 'smoothie' THEN 4 END
        END) AS price_6
        FROM rule_5)
    SELECT *, coalesce(quantity_3, {exact_divide("total_2", "price_6")}) AS quantity_6 FROM rule_6)"""


def finalize_rows(repaired_table: str) -> str:
    """Cast repaired sales to their final types and fill null labels with 'Unknown'."""
    return f"""(
    SELECT * EXCLUDE (price_1, item_1, total_2, quantity_3, price_4, item_5, price_6, quantity_6)
        REPLACE (
            coalesce(item_5, 'Unknown') AS item,
            try_cast(round(quantity_6) AS INT) AS quantity,
            try_cast(round(price_6, 2) AS DECIMAL(10,2)) AS price_per_unit,
            try_cast(round(total_2, 2) AS DECIMAL(10,2)) AS total_spent,
            coalesce(payment_method, 'Unknown') AS payment_method,
            coalesce(location, 'Unknown') AS location)
    FROM {repaired_table})"""


def clean_rows(table: str) -> str:
    """Parse, repair and finalize raw sales."""
    return finalize_rows(repair_rows(parse_rows(table)))


def publishable_rows(cleaned_table: str) -> str:
    """Deduplicate sales that meet the table constraints, then drop IDs with conflicting rows."""
    return f"""(
    SELECT * FROM (SELECT DISTINCT {ALL_FIELDS} FROM {cleaned_table} WHERE {MEETS_TABLE_CONSTRAINTS})
    QUALIFY count(*) OVER (PARTITION BY transaction_id) = 1)"""


def first_per_id(table: str, order_by: str = "sent_at DESC, delivery_id DESC") -> str:
    """Select the first row per transaction ID by ``order_by`` (the latest version by default)."""
    row_number = f"row_number() OVER (PARTITION BY transaction_id ORDER BY {order_by})"
    return f"(SELECT * FROM {table} QUALIFY {row_number} = 1)"


def accepted_deliveries() -> str:
    """Select the cleaned feed deliveries that meet the table constraints."""
    return f"(SELECT * FROM {clean_rows('till_feed')} WHERE {MEETS_TABLE_CONSTRAINTS})"


def impute_amounts(table: str, statistic: Callable[[str, str, int], str]) -> str:
    """Impute null amounts with ``statistic(column, window, scale)``, per item and then globally."""

    def impute(column: str) -> str:
        sql_type, scale = ("INT", 0) if column == "quantity" else ("DECIMAL(10,2)", 2)
        item_stat = statistic(
            column, f"(PARTITION BY {label_or_unknown('item')})", scale
        )
        return f"coalesce({column}, {item_stat}, {statistic(column, '()', scale)})::{sql_type}"

    imputed_count = each(
        AMOUNT_COLUMNS,
        lambda c: f"({c} IS NULL AND {impute(c)} IS NOT NULL)::INT",
        " + ",
    )
    amount_exprs = each(AMOUNT_COLUMNS, lambda c: f"{impute(c)} AS {c}")
    return f"(SELECT * REPLACE ({amount_exprs}), {imputed_count} AS filled_cells FROM {table})"


def median(column: str, window: str, scale: int) -> str:
    """Compute the median over a window, widening the type first to avoid double rounding."""
    return f"round(median({column}::DECIMAL(18,3)) OVER {window}, {scale})"


def _item_for_price(price: str) -> str:
    when_clauses = "WHEN 2 THEN 'Coffee' WHEN 1 THEN 'Cookie' WHEN 5 THEN 'Salad' WHEN 1.5 THEN 'Tea'"
    return f"CASE {price} {when_clauses} END"
