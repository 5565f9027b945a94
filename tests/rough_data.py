"""Generate a small random dataset with a high rate of malformed records and edge cases.

All data is synthetic, including the corrupted messages.
"""

import json
from datetime import timedelta
from decimal import Decimal
from random import Random

from tests.support import START, change, message, rule, rule_edit, write_dataset

_NUM_MESSAGES = 1500
_LAST_SEQ = _NUM_MESSAGES * 2
_SPAN = timedelta(days=28)
_CHAIN_LENGTH = 45

_TEXTS = [
    '"Ann"',
    '"Bo"',
    '"bo"',
    '" "',
    '""',
    "null",
    '"上海"',
    '"e\\u0301"',
    '"\\"q\\": 1.50,"',
    '"😀"',
    "true",
]
_NUMBERS = [
    "19.90",
    "7",
    "-0.005",
    '" 3.5 "',
    '"1,5"',
    "10000000.25",
    "1" * 45,
    "null",
    '""',
    "2.5e3",
]
_KEYS = [
    *["1"] * 8,
    *map(str, range(2, 12)),
    '"1"',
    '"01"',
    '" "',
    '""',
    "null",
    '"😀"',
    '"～"',
]
_VALUES = {
    "price": _NUMBERS,
    "weight": _NUMBERS,
    "stock": _NUMBERS,
    "is_sale": ["true", "0", '"yes"', '" false"'],
    "create_time": [
        '"2024-02-29 23:59:59"',
        '"2023-02-29 10:00:00"',
        '"2024-01-01 24:00:00"',
        '"2024-1-1"',
    ],
    "attrs": [
        '{"color": "red", "sizes": [1.50, null]}',
        '{"color": 5}',
        "[]",
        '"{\\"color\\": \\"blue\\"}"',
    ],
}
_FIELDS = {
    "user": ["id", "nick_name", "level", "region", "phone", "～", "😀"],
    "member": ["id", "nick_name", "level"],
    "sku": ["id", "name", "type", "brand_id", "category_id", *_VALUES],
    "brand": ["id", "name", "Name", "a.b", "x:y"],
    "category": ["id", "name", "parent_id"],
    "dict": ["code", "name", "id"],
    "order": ["id", "user_id", "store_id"],
    "order_line": ["id", "order_id", "sku_id"],
    "Ü/x=1": ["id", "name"],
    "": ["id"],
    None: ["id"],
}
_RULES = [
    rule("user", "id,nick_name,level,region,😀,～"),
    rule("member", "id,level,nick_name", "dim_user"),
    rule("sku", ",".join(_FIELDS["sku"])),
    rule("brand", "id,name,Name,a.b,x:y, NAME,,name", family=",info,extra,info"),
    rule("category", "id,name,parent_id"),
    rule("dict", "code,name", "Dim Ü/=%", key="code"),
    rule("order", "user_id"),
    rule("order_line", None),
]
_CORRUPTED = [
    None,
    b"",
    b"null",
    b'[{"database":"shop"}]',
    b'{"database":"shop","table":"user","type":"insert","data":{"id":',
    b'{"database":"shop","table":"user","type":"insert","data":{"id":2}} trailing',
    b'{"database":"shop","table":"user","type":"insert","data":{"id":2}}]',
    b'{"database":"shop","table":"user","type":"insert","data":{"id":3,"nick_name":"z\xff\xe6\x95"}}',
    b'\n{ "data" : { "id" : 4 , "name" : "x" } , "type" : "update" , "table" : "sk\\u0075" , "database" : "shop" } ',
]


def _random_value(random, field):
    if field.endswith(("id", "code")):
        return random.choice(_KEYS)
    return random.choice(_VALUES.get(field, _TEXTS))


def _random_row(random, table, field_probability=0.75):
    fields = [
        field
        for field in _FIELDS[table]
        if random.random() < (0.97 if field in ("id", "code") else field_probability)
    ]
    return (
        "{"
        + ", ".join(f'"{field}": {_random_value(random, field)}' for field in fields)
        + "}"
    )


def _random_change(random, seq, arrived_at, committed_at):
    table = random.choice([*_FIELDS, "user", "user", "sku", "sku", "sku", "order_line"])
    valid_ops = (
        ["insert"] * 9 + ["update"] * 16 + ["delete"] * 2 + ["bootstrap-insert"] * 4
    )
    op = random.choice(
        [*valid_ops, "bootstrap-start", "bootstrap-complete", "UPDATE", None]
    )
    epoch_seconds = int(committed_at.timestamp()) // 7200 * 7200
    envelope_fields = {
        "ts": random.choice(
            [epoch_seconds] * 12 + [None, str(epoch_seconds), epoch_seconds + 0.5]
        )
    }
    if random.random() < 0.03:
        envelope_fields["database"] = random.choice(["Shop", None])
    if op == "update" and random.random() < 0.6:
        old = {
            field: random.choice(["Ann", None, 1, 2, 3])
            for field in _FIELDS[table]
            if random.random() < 0.35
        }
        envelope_fields["old"] = old
    data = (
        _random_row(random, table)
        if random.random() < 0.95
        else random.choice(["{}", "null", '"gone"', "[1]"])
    )
    return change(seq, table, op, data, arrived_at, **envelope_fields)


def _messages(random):
    messages = []
    for seq in range(2, _LAST_SEQ + 1, 2):
        committed_at = START + _SPAN * (seq / (_LAST_SEQ + 1))
        lateness = (
            timedelta(days=random.random() * 6)
            if random.random() < 0.15
            else timedelta()
        )
        arrived_at = committed_at + lateness
        random_draw = random.random()
        if random_draw < 0.04:
            messages.append(message(seq, random.choice(_CORRUPTED), arrived_at))
        elif random_draw < 0.07 and messages:
            messages.append(message(seq, random.choice(messages)[-1], arrived_at))
        else:
            messages.append(_random_change(random, seq, arrived_at, committed_at))
    keys = [
        random.choice([None, "", "hot", f"cold {number}"])
        for number in range(len(messages))
    ]
    messages = [
        (*row[:4], key, row[5]) for row, key in zip(messages, keys, strict=True)
    ]
    messages += random.choices(messages, k=60)
    random.shuffle(messages)
    return messages


def _rule_messages(random):
    user_rule, member_rule, sku_rule, brand_rule, _, dict_rule, *_ = _RULES
    renamed_rule = rule("Ü/x=1", "id,name", dict_rule[1])
    edits = [
        ("r", user_rule, None),
        ("u", sku_rule, sku_rule),
        ("d", None, member_rule),
        ("c", rule("member", "id,level", "dim_user", family="extra,info"), None),
        ("d", None, brand_rule),
        ("c", brand_rule, None),
        ("u", rule("user", "nick_name", key="id"), user_rule),
        (None, renamed_rule, dict_rule),
        ("u", rule("Ü/x=1", "id,name", "dim_USER"), renamed_rule),
        ("u", None, sku_rule),
        ("c", rule("dict", "id,name", "dim_brand"), None),
        ("d", None, rule("gone", None)),
    ]
    edit_seqs = sorted(random.sample(range(100, _LAST_SEQ - 600), len(edits)))
    messages = [
        rule_edit(seq, *edit) for seq, edit in zip(edit_seqs, edits, strict=True)
    ]
    mixed_case_fields = {
        "sourceTable": "order",
        "SINKTABLE": "dim_order",
        "sinkFamily": "f",
        "sink__columns": "id",
    }
    source = {"db": "shop_config", "table": "dim_rules"}
    messages += [
        (
            _LAST_SEQ - 300,
            json.dumps(
                {
                    "op": "c",
                    "after": {**mixed_case_fields, "sinkRowKey": "id"},
                    "source": source,
                }
            ),
        ),
        rule_edit(_LAST_SEQ + 10, "d", before=rule("order", "id")),
        rule_edit(51, "d", before=user_rule, database="elsewhere"),
        (52, None),
        (53, '{"op":"d"'),
        (54, "{}"),
        messages[1],
    ]
    random.shuffle(messages)
    return messages


def _stored_cells(random):
    cells = {}
    for source, table in [(row[0], row[1]) for row in _RULES] + [
        ("user", "dim_unruled"),
        ("user", ""),
    ]:
        for key in ["1", "2", "3", "20", "21", "", "01"]:
            for field in _FIELDS[source]:
                if random.random() < 0.6:
                    family = random.choice(["info", "info", "info", "extra", "info:x"])
                    cells[table, key, family, field] = random.choice(
                        ["Ann", "", "1", "2", "21"]
                    )
    cells["dim_unruled", "1", "info", "x:y"] = cells[
        "dim_unruled", "1", "info:x", "y"
    ] = "same column name"
    parents = {
        f"c{depth}": f"c{depth - 1}" if depth else "" for depth in range(_CHAIN_LENGTH)
    }
    parents |= {f"ring{index}": f"ring{(index + 1) % 7}" for index in range(7)}
    parents |= {"self": "self", "into": "ring3", "lost": "nobody", "under_lost": "lost"}
    cells |= {
        ("dim_category", key, "info", "parent_id"): parent
        for key, parent in parents.items()
    }
    return [
        (*cell_key, value, START - timedelta(days=1))
        for cell_key, value in cells.items()
    ]


def _sales(random):
    def maybe_null(value):
        return value if random.random() < 0.92 else None

    sales = [
        (
            maybe_null(random.choice([1, 1, 1, *range(2, 60)])),
            maybe_null(f"o{random.randrange(150)}"),
            maybe_null(
                random.choice(
                    ["华东"] * 8
                    + ["华北", "East", "Eastern", "east", "East ", "", "a-b"]
                )
            ),
            maybe_null(
                random.choice(["1"] * 6 + [*map(str, range(2, 25)), "", " 1", "01"])
            ),
            maybe_null(random.choice(["c1", "c2"])),
            maybe_null(
                Decimal(random.choice([-250, 0, 1999, 1999, 500, 10**15])) / 100
            ),
            maybe_null(START + timedelta(minutes=30 * random.randrange(28 * 48))),
        )
        for _ in range(600)
    ]
    return sales + [sales[0]] * 100


def write_dirty_dataset(data_dir, seed):
    random = Random(seed)
    tables = random.choices(["user", "member", "sku", "brand", "order_line"], k=120)
    source_snapshot = [
        (
            row_no,
            table,
            _LAST_SEQ - 800 - row_no % 2,
            random.choice([_random_row(random, table)] * 12 + [None, "{", "{}"]),
        )
        for row_no, table in enumerate(tables)
    ]
    catalog = [
        (f"dim_{name}", "shop_dim", ["info", "a,b"])
        for name in ("user", "sku", "category", "unruled")
    ]
    return write_dataset(
        data_dir,
        change_messages=_messages(random),
        rule_snapshot=_RULES,
        rule_messages=_rule_messages(random),
        consumer_offsets=[
            ("dim_sync", 0, 1001, START),
            ("dim_sync", 1, 10**6, START),
            ("audit", 0, 600, START),
            ("absent", 9, 5, START),
        ],
        stored_tables=[*catalog, ("dim_sku", "elsewhere", ["base"])],
        stored_cells=_stored_cells(random),
        source_rows=source_snapshot + source_snapshot[:10],
        region_sales=_sales(random),
    )
