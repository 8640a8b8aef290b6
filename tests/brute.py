"""Plain-Python versions of the capture decoders, for checking Spark results.

Everything here is written directly from the meaning of each table, one row
at a time, with the json module; it shares no code with the library.
"""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal

CENT = Decimal("0.01")
UNKNOWN_STATUS = "未知状态"


def loads(text):
    """JSON value with exact decimals, or a marker when the text does not parse."""
    try:
        return json.loads(text, parse_float=Decimal)
    except (ValueError, TypeError):
        return BAD


class _Bad:
    pass


BAD = _Bad()


def as_object(text):
    if text is None:
        return None
    value = loads(text)
    return value if isinstance(value, dict) else None


def row_list(doc):
    if not isinstance(doc, dict):
        return None
    data = doc.get("data")
    if not isinstance(data, dict):
        return None
    rows = data.get("rowList")
    return rows if isinstance(rows, list) else None


def is_text(v):
    return v is None or isinstance(v, str)


def is_number(v):
    return v is None or (isinstance(v, (int, Decimal)) and not isinstance(v, bool))


def is_integer(v):
    return v is None or (isinstance(v, int) and not isinstance(v, bool))


def is_object(v):
    return v is None or isinstance(v, dict)


def is_object_list(v):
    return v is None or (isinstance(v, list) and all(x is None or isinstance(x, dict) for x in v))


TEXT = ["orderId", "createdAt", "paidAt", "expiredAt", "receiver", "receiverPhone", "address",
        "receiverProvince", "receiverCity", "receiverDistrict", "relatedId", "relatedType"]
MONEY = ["orderPrice", "expressPrice", "paidPrice", "orderOriginalPrice", "afterDiscountPrice"]


def types_ok(order):
    info = order["orderInfo"]
    if not is_text(order.get("productNum")):
        return False
    if not all(is_text(info.get(k)) for k in TEXT):
        return False
    if not all(is_number(info.get(k)) for k in MONEY):
        return False
    for k in ["status", "orderType", "deliverPattern"]:
        v = info.get(k)
        if not is_object(v) or (v and not (is_text(v.get("name")) and is_text(v.get("key")))):
            return False
    for k in ["buyer", "seller"]:
        v = info.get(k)
        if not is_object(v) or (v and not all(is_text(v.get(f)) for f in ["id", "name", "phone"])):
            return False
    products, actions = order.get("products"), order.get("activeActions")
    if not is_object_list(products) or not is_object_list(actions):
        return False
    for p in products or []:
        if p is None:
            continue
        if not all(is_text(p.get(k)) for k in
                   ["productId", "productName", "description", "cover", "whiteBgPng"]):
            return False
        if not (is_number(p.get("uintPrice")) and is_number(p.get("price"))
                and is_integer(p.get("amount"))):
            return False
        specs = p.get("specValues")
        if not is_object_list(specs):
            return False
        for s in specs or []:
            if s and not all(is_text(s.get(k)) for k in ["id", "name", "value", "color", "labelColor"]):
                return False
    for a in actions or []:
        if a and not (is_text(a.get("action")) and is_text(a.get("actionName"))):
            return False
    return True


def text(v):
    return "" if v is None else v


def money(v):
    return (Decimal(0) if v is None else Decimal(v)).quantize(CENT, ROUND_HALF_UP)


def elements(captures, require_page=True):
    """(capture row, row_pos, element) for every parsed order-list element."""
    for c in captures:
        if require_page and c["page"] is None:
            continue
        rows = row_list(as_object(c["body"]))
        if rows is None:
            continue
        for i, e in enumerate(rows):
            yield c, i, e


def orders(captures):
    """(capture row, row_pos, element, good) for elements whose orderInfo is an object."""
    for c, i, e in elements(captures):
        if isinstance(e, dict) and isinstance(e.get("orderInfo"), dict):
            yield c, i, e, types_ok(e)


def order_slim(captures):
    out = []
    for c, i, e, good in orders(captures):
        if not good:
            continue
        info = e["orderInfo"]
        status = info.get("status") or {}
        buyer = info.get("buyer") or {}
        seller = info.get("seller") or {}
        out.append((
            c["run_file"], c["entry_pos"], i, c["page"], text(info.get("orderId")),
            text(status.get("name")), text(status.get("key")), text(info.get("createdAt")),
            text(buyer.get("name")), text(buyer.get("phone")), text(seller.get("name")),
            text(info.get("receiver")), text(info.get("address")),
            money(info.get("orderPrice")), money(info.get("paidPrice")), money(info.get("expressPrice")),
        ))
    return out


def products_slim(captures):
    out = []
    for c, i, e, good in orders(captures):
        if not good:
            continue
        for j, p in enumerate(e.get("products") or []):
            p = p or {}
            amount = p.get("amount")
            specs = [
                (text((s or {}).get("name")), text((s or {}).get("value")),
                 text((s or {}).get("color")), text((s or {}).get("labelColor")))
                for s in (p.get("specValues") or [])
            ]
            out.append((
                c["run_file"], c["entry_pos"], i, j, text(p.get("productName")), text(p.get("cover")),
                text(p.get("whiteBgPng")), money(p.get("price")), 1 if amount is None else amount,
                text(p.get("description")), specs,
            ))
    return out


def order_ids(captures):
    return [(c["run_file"], c["entry_pos"], i, e["orderInfo"]["orderId"])
            for c, i, e, _ in orders(captures) if e["orderInfo"].get("orderId") is not None]


def status_index(captures):
    out = []
    for c, i, e, good in orders(captures):
        info = e["orderInfo"]
        status = info.get("status")
        if not good or text(info.get("orderId")) == "":
            continue
        if not isinstance(status, dict) or all(v is None for v in status.values()):
            continue
        name = status.get("name")
        out.append((c["run_file"], c["entry_pos"], i, text(info.get("orderId")),
                    UNKNOWN_STATUS if name is None else name))
    return out


def quarantine(captures):
    out = []
    for c in captures:
        if c["page"] is None or c["body"] is None:
            continue
        if c["http_status"] == 200 and as_object(c["body"]) is None:
            out.append((c["run_file"], c["entry_pos"], None, "bad_json"))
    for c, i, e in elements(captures):
        if not isinstance(e, dict):
            out.append((c["run_file"], c["entry_pos"], i, "not_object"))
        elif isinstance(e.get("orderInfo"), dict) and not types_ok(e):
            out.append((c["run_file"], c["entry_pos"], i, "wrong_type"))
    return out


def page_ids(captures):
    """(capture row, ids) for every parsed page, page number optional."""
    for c in captures:
        rows = row_list(as_object(c["body"]))
        if rows is None:
            continue
        ids = []
        for e in rows:
            if isinstance(e, dict) and isinstance(e.get("orderInfo"), dict):
                oid = e["orderInfo"].get("orderId")
                if oid is not None:
                    ids.append(oid if isinstance(oid, str) else json.dumps(oid))
        yield c, ids


def classify(c):
    doc = as_object(c["body"])
    if c["http_status"] == 405 and doc is not None and doc.get("errCode") == "SIG.FAIL":
        return "signature_expired"
    if c["http_status"] != 200:
        return "http_error"
    if doc is None:
        return "bad_json"
    code = doc.get("code")
    zero = (isinstance(code, (int, Decimal)) and not isinstance(code, bool) and code == 0) or code == "0"
    if not zero:
        return "api_warning"
    rows = row_list(doc)
    if not rows:
        return "empty"
    return "ok"
