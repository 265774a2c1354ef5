"""Brute-force Python reference implementations for logic that SQL can't express."""

import re
from datetime import date
from fractions import Fraction

from tallyhouse.functions.fields import MISSING_MARKERS
from tallyhouse.schema import CLEAN_COLUMNS, SOURCES


def parse_csv(text):
    """Parse CSV character by character into (column names, rows of fields), or return None if it is unparseable."""
    if text is None:
        return None
    rows, fields, field, state = [], [], "", "line start"
    for token in [*re.findall(r"\r\n|.", text.removeprefix("\ufeff"), re.DOTALL), "\n"]:
        if state == "quoted":
            state, field = ("closed", field) if token == '"' else (state, field + token)
        elif token in ("\n", "\r\n"):
            rows += [] if state == "line start" else [[*fields, field]]
            fields, field, state = [], "", "line start"
        elif token == ",":
            fields = [*fields, field]
            field = ""
            state = "field start"
        elif token == '"' and state != "plain":
            field = field + '"' * (state == "closed")
            state = "quoted"
        else:
            field, state = field + token, "plain"
    if state == "quoted" or not rows or any(len(row) > len(rows[0]) for row in rows):
        return None
    return rows[0], rows[1:]


def fields_to_record(columns, fields):
    """Map column names to field values, converting missing values to None."""
    record = {}
    for column, value in zip(columns, [*fields, *[""] * len(columns)]):
        record.setdefault(column, None if value in MISSING_MARKERS else value)
    return record


def load_delivery(delivery):
    """Return a landed delivery's header record count and cleaned rows, or None if it can't be loaded."""
    files = [parse_csv(delivery[f"{source.name}_csv"]) for source in SOURCES]
    if any(
        file is None or not set(source.required) <= set(file[0])
        for file, source in zip(files, SOURCES)
    ):
        return None
    headers, details, customers = (
        [fields_to_record(columns, fields) for fields in rows]
        for columns, rows in files
    )
    return len(headers), clean_transactions(headers, details, customers)


def clean_transactions(headers, details, customers):
    first_header_by_id = {
        header["transaction_id"]: header for header in reversed(headers)
    }
    first_detail_by_id = {
        detail["transaction_id"]: detail for detail in reversed(details)
    }
    contacts_by_id = {
        _normalize_customer_id(customer["customer_id"]): customer
        for customer in reversed(customers)
    }
    rows = []
    for transaction_id in first_header_by_id.keys() & first_detail_by_id.keys():
        header, detail = (
            first_header_by_id[transaction_id],
            first_detail_by_id[transaction_id],
        )
        customer_id = _normalize_customer_id(header["customer_id"])
        amount, qtty, price = map(
            _parse_positive_float,
            (header["transaction_amount"], detail["qtty"], detail["price"]),
        )
        status = header["transaction_status"]
        trade_type = detail["transaction_type"]
        values = [
            transaction_id,
            customer_id,
            _parse_date(header["transaction_date"]),
            amount,
            status,
            trade_type,
            qtty,
            price,
        ]
        if (
            None not in values
            and status in ("approved", "rejected", "pending")
            and trade_type in ("buy", "sell")
        ):
            contact = contacts_by_id.get(customer_id, {})
            values += [contact.get("customer_name"), contact.get("customer_email")]
            rows.append(dict(zip(CLEAN_COLUMNS, values)))
    return rows


def compute_positions(movements, position=Fraction(0), avg_cost=Fraction(0)):
    """Yield the position and average cost after each (type, quantity, price) movement, using exact arithmetic."""
    for trade_type, qtty, price in movements:
        quantity = Fraction(str(qtty))
        if trade_type == "buy":
            position, avg_cost = position + quantity, (
                position * avg_cost + quantity * Fraction(price)
            ) / (position + quantity)
        elif quantity < position:
            position -= quantity
        else:
            position = avg_cost = Fraction(0)
        yield position, float(avg_cost)


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    component_ids = {node: node for node in nodes}
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def _normalize_customer_id(text):
    if text is None:
        return None
    stripped = text.strip()
    return (
        f"C{int(stripped[1:])}"
        if stripped[:1] == "C" and stripped[1:].isdigit()
        else stripped
    )


def _parse_date(text):
    try:
        return date(*map(int, re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", text).groups()))
    except (AttributeError, TypeError, ValueError):
        return None


def _parse_positive_float(text):
    try:
        return float(text) if float(text) > 0 and not set(text) & set("_\t\n") else None
    except (TypeError, ValueError):
        return None
