"""Record-at-a-time reference implementation of the dimension job, used to validate the set-based jobs."""

import json
from collections import Counter, defaultdict

_CHANGE_TYPES = ("insert", "update", "delete", "bootstrap-insert")


class Number(str):
    """A JSON number that preserves its original text representation."""


def _reject_constant(constant):
    raise ValueError(constant)


def parse_object(text):
    try:
        value = json.loads(
            text, parse_int=Number, parse_float=Number, parse_constant=_reject_constant
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def compact(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(
                f"{compact(name)}:{compact(value[name])}" for name in sorted(value)
            )
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        str(value)
        if isinstance(value, Number)
        else json.dumps(value, ensure_ascii=False)
    )


def to_text(value):
    return value if value is None or type(value) is str else compact(value)


def _entries(comma_list):
    return [entry for entry in (comma_list or "").split(",") if entry]


def _extract_rule_fields(row_image):
    normalized = {
        name.replace("_", "").lower(): value
        for name, value in (row_image or {}).items()
    }
    return tuple(
        normalized.get(name)
        for name in (
            "sourcetable",
            "sinktable",
            "sinkfamily",
            "sinkcolumns",
            "sinkrowkey",
        )
    )


class Replay:
    """Replay input rows in sequence order, tracking current `cells()`, closed versions in `history` and `effects` counts."""

    def __init__(
        self,
        messages,
        snapshot,
        rule_messages,
        stored=(),
        empty_overwrites=False,
        reset_on_update=True,
    ):
        self.rules = {}
        self.rows = defaultdict(dict)
        self.history = []
        self.effects = Counter()
        self._skipped = (None,) if empty_overwrites else (None, "")
        self._reset_on_update = reset_on_update
        for table, key, family, qualifier, value, _ in stored:
            self.rows[table, key][family, qualifier] = (value, None, None)
        for row in snapshot:
            self._take_rule("r", row, None)
        events = {(seq, 0, value) for seq, value in rule_messages} | {
            (row[0], 1, row[-1]) for row in messages
        }
        for seq, is_change, value in sorted(events, key=lambda event: event[:2]):
            if is_change:
                self._take_change(
                    seq, parse_object((value or b"").decode(errors="replace")) or {}
                )
            else:
                self._take_rule_message(seq, parse_object(value) or {})

    def cells(self):
        return Counter(
            (*row_id, *column, value, seq)
            for row_id, cells in self.rows.items()
            for column, (value, seq, _) in cells.items()
        )

    def versions(self):
        open_versions = [
            (*row_id, *column, valid_from, None, value, None)
            for row_id, cells in self.rows.items()
            for column, (value, _, valid_from) in cells.items()
        ]
        return Counter(self.history + open_versions)

    def _take_rule_message(self, seq, envelope):
        source = envelope.get("source") or {}
        op = envelope.get("op")
        if (source.get("db"), source.get("table")) == ("shop_config", "dim_rules"):
            before = _extract_rule_fields(envelope.get("before"))
            after = _extract_rule_fields(envelope.get("after"))
            self._take_rule(
                op if op in ("r", "c", "d") else "u",
                before if op == "d" else after,
                seq,
                before[0],
            )

    def _take_rule(self, op, rule, seq, previous_source=None):
        source, sink, families, columns, key = rule
        if not (source and sink) or (
            op != "d" and not (_entries(families) and key in _entries(columns))
        ):
            return
        if op in ("u", "d"):
            self.rules.pop(previous_source, None)
        if op == "d" or (op == "u" and self._reset_on_update):
            for row_id in [row_id for row_id in self.rows if row_id[0] == sink]:
                self._remove(row_id, seq, "reset")
        if op != "d":
            self.rules[source] = (
                sink,
                _entries(families)[0],
                set(_entries(columns)),
                key,
            )

    def _take_change(self, seq, envelope):
        data = envelope.get("data")
        op = envelope.get("type")
        is_valid = (
            envelope.get("database") == "shop"
            and op in _CHANGE_TYPES
            and isinstance(data, dict)
        )
        if not is_valid or envelope.get("table") not in self.rules:
            return
        sink, family, columns, key = self.rules[envelope["table"]]
        row_id = (sink, to_text(data.get(key)))
        if not row_id[1]:
            return
        if op == "delete":
            self.effects[
                sink, "removed" if self.rows[row_id] else "absent_deletes"
            ] += 1
            self._remove(row_id, seq, "delete")
            return
        effect = "unchanged" if self.rows[row_id] else "created"
        for name in columns:
            value = to_text(data.get(name))
            if (
                value not in self._skipped
                and self._write(row_id, (family, name), value, seq)
                and effect == "unchanged"
            ):
                effect = "changed"
        self.effects[sink, effect] += 1

    def _write(self, row_id, column, value, seq):
        previous_value, _, valid_from = self.rows[row_id].get(
            column, (None, None, None)
        )
        if previous_value not in (None, value):
            self.history.append(
                (*row_id, *column, valid_from, seq, previous_value, "overwrite")
            )
        self.rows[row_id][column] = (
            value,
            seq,
            valid_from if previous_value == value else seq,
        )
        return previous_value != value

    def _remove(self, row_id, seq, reason):
        for column, (value, _, valid_from) in self.rows.pop(row_id).items():
            self.history.append((*row_id, *column, valid_from, seq, value, reason))
