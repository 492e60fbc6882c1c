"""A row-at-a-time model of the feed load, used only to check the Spark plans.

It visits runs in ascending order, a run's rooms before its students, rows by
seq, and applies each rule literally, keeping the stored keys in Python sets.
"""

from __future__ import annotations

import datetime as dt
import re
import unicodedata

INT_TEXT = re.compile(r"[+-]?[0-9]+")
BIRTHDAY_TEXT = re.compile(
    r"([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[T ]([0-9]{2}):([0-9]{2}):([0-9]{2})(?:\.([0-9]{1,6}))?)?"
)


def fold(name: str) -> str:
    text = unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold())
    return "".join(c for c in text if not unicodedata.category(c).startswith("M"))


def p_int(text):
    if text is None:
        return None, False
    if INT_TEXT.fullmatch(text) and -(2**31) <= int(text) < 2**31:
        return int(text), False
    return None, True


def p_name(text, limit):
    if text is None:
        return None, False
    if text == "":
        return None, True
    return text, len(text) > limit


def p_sex(text):
    if text is None:
        return None, False
    up = text.upper()
    return (up, False) if up in ("M", "F") else (None, True)


def p_birthday(text):
    if text is None:
        return None, False
    m = BIRTHDAY_TEXT.fullmatch(text)
    if not m:
        return None, True
    y, mo, d = int(m[1]), int(m[2]), int(m[3])
    h, mi, s = (int(m[i]) if m[i] else 0 for i in (4, 5, 6))
    try:
        value = dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None, True
    if m[7] and m[7][0] >= "5":
        value += dt.timedelta(seconds=1)
    return value, False


def coerce_room(row):
    rid, bad_id = p_int(row["id"])
    name, bad_name = p_name(row["name"], 10)
    invalid = [n for n, b in (("id", bad_id), ("name", bad_name)) if b]
    return {"seq": row["seq"], "batch_id": row["batch_id"], "id": rid, "name": name, "invalid": invalid}


def coerce_student(row):
    sid, b1 = p_int(row["id"])
    name, b2 = p_name(row["name"], 100)
    bday, b3 = p_birthday(row["birthday"])
    sex, b4 = p_sex(row["sex"])
    room, b5 = p_int(row["room"])
    invalid = [n for n, b in (("id", b1), ("name", b2), ("birthday", b3), ("sex", b4), ("room", b5)) if b]
    return {
        "seq": row["seq"], "batch_id": row["batch_id"], "id": sid, "name": name,
        "birthday": bday, "sex": sex, "room": room, "invalid": invalid,
    }


def distinct_by_seq(rows):
    seen = {}
    for r in rows:
        seen.setdefault(r["seq"], r)
    return sorted(seen.values(), key=lambda r: r["seq"])


def sequential_load(kept_rooms, kept_students, room_rows, student_rows):
    """Returns (rooms {id: (name, batch)}, students {id: row}, rejects {(source, seq): reason}, log {batch: ...})."""
    rooms = {int(r["id"]): (r["name"], None) for r in kept_rooms}
    keys = {fold(r["name"]) for r in kept_rooms}
    students = {int(s["id"]): dict(s, load_batch=None) for s in kept_students}
    rejects, log = {}, {}
    rc = [coerce_room(r) for r in distinct_by_seq(room_rows)]
    sc = [coerce_student(r) for r in distinct_by_seq(student_rows)]
    batches = sorted({r["batch_id"] for r in rc} | {s["batch_id"] for s in sc})
    for b in batches:
        rb = sorted((r for r in rc if r["batch_id"] == b), key=lambda r: r["seq"])
        sb = sorted((s for s in sc if s["batch_id"] == b), key=lambda s: s["seq"])
        rooms_bad = any(r["invalid"] for r in rb)
        students_bad = any(s["invalid"] for s in sb)
        added_r = added_s = 0
        for r in rb:
            if r["invalid"]:
                rejects[("rooms", r["seq"])] = "invalid_value"
            elif rooms_bad:
                rejects[("rooms", r["seq"])] = "batch_rejected"
            elif r["id"] is None or r["name"] is None:
                rejects[("rooms", r["seq"])] = "null_field"
            elif r["id"] in rooms:
                rejects[("rooms", r["seq"])] = "id_taken"
            elif fold(r["name"]) in keys:
                rejects[("rooms", r["seq"])] = "name_taken"
            else:
                rooms[r["id"]] = (r["name"], b)
                keys.add(fold(r["name"]))
                added_r += 1
        for s in sb:
            fields = [s[k] for k in ("id", "name", "birthday", "sex", "room")]
            if s["invalid"]:
                rejects[("students", s["seq"])] = "invalid_value"
            elif rooms_bad or students_bad:
                rejects[("students", s["seq"])] = "batch_rejected"
            elif any(v is None for v in fields):
                rejects[("students", s["seq"])] = "null_field"
            elif s["room"] not in rooms:
                rejects[("students", s["seq"])] = "unknown_room"
            elif s["id"] in students:
                rejects[("students", s["seq"])] = "id_taken"
            else:
                students[s["id"]] = dict(s, load_batch=b)
                added_s += 1
        log[b] = (
            "rejected" if rooms_bad else "loaded",
            "not_run" if rooms_bad else ("rejected" if students_bad else "loaded"),
            added_r,
            added_s,
        )
    return rooms, students, rejects, log


def unique_keys_first_wins(room_rows):
    """Accepted (seq, id, name) visiting valid complete rows by seq, runs ignored."""
    ids, keys, out = set(), set(), []
    for r in (coerce_room(x) for x in distinct_by_seq(room_rows)):
        if r["invalid"] or r["id"] is None or r["name"] is None:
            continue
        k = fold(r["name"])
        if r["id"] in ids or k in keys:
            continue
        ids.add(r["id"])
        keys.add(k)
        out.append((r["seq"], r["id"], r["name"]))
    return out


def _text(value):
    if value is None or isinstance(value, str):
        return value
    if isinstance(value, bool):
        return "true" if value else "false"
    return str(value)


def parse_body(body):
    """(problem, elements) with element values as text; numbers keep their JSON text."""
    import json

    def no_constants(name):
        raise ValueError(name)

    try:
        value = json.loads(body, parse_int=str, parse_float=str, parse_constant=no_constants)
    except ValueError:
        return "not_json", None
    if not isinstance(value, list):
        return "not_array", None
    problem = None if all(isinstance(v, dict) for v in value) else "non_object_element"
    return problem, value


def sequential_upload(kept_rooms, kept_students, files):
    """Returns (rooms, students, rejects {(file_id, pos): reason}, log {run: (status, rooms, students)})."""
    rooms = {int(r["id"]): r["name"] for r in kept_rooms}
    keys = {fold(r["name"]) for r in kept_rooms}
    students = {int(s["id"]): dict(s) for s in kept_students}
    rejects, log = {}, {}
    for run in sorted({f["upload_run"] for f in files}):
        fs = sorted((f for f in files if f["upload_run"] == run), key=lambda f: f["file_id"])
        parsed = {f["file_id"]: parse_body(f["body"]) for f in fs}
        if any(parsed[f["file_id"]][0] in ("not_json", "not_array") for f in fs):
            for f in fs:
                problem, els = parsed[f["file_id"]]
                if els is None:
                    rejects[(f["file_id"], None)] = "run_unparsable"
                else:
                    for pos in range(len(els)):
                        rejects[(f["file_id"], pos)] = "run_unparsable"
            log[run] = ("unparsable", 0, 0)
            continue

        def converted(f, coerce):
            out = []
            for pos, el in enumerate(parsed[f["file_id"]][1]):
                if not isinstance(el, dict):
                    out.append((pos, None, ["element"]))
                    continue
                row = coerce({"seq": pos, "batch_id": run, **{k: _text(el.get(k)) for k in ("id", "name", "birthday", "sex", "room")}})
                out.append((pos, row, row["invalid"]))
            return out

        room_els = [(f, *e) for f in fs if f["kind"] == "rooms" for e in converted(f, coerce_room)]
        rooms_bad = any(inv for _, _, _, inv in room_els)
        added_r = added_s = 0
        for f, pos, r, inv in room_els:
            key = (f["file_id"], pos)
            if inv:
                rejects[key] = "invalid_value"
            elif rooms_bad:
                rejects[key] = "batch_rejected"
            elif r["id"] is None or r["name"] is None:
                rejects[key] = "null_field"
            elif r["id"] in rooms:
                rejects[key] = "id_taken"
            elif fold(r["name"]) in keys:
                rejects[key] = "name_taken"
            else:
                rooms[r["id"]] = r["name"]
                keys.add(fold(r["name"]))
                added_r += 1
        any_file_bad = False
        for f in (f for f in fs if f["kind"] == "students"):
            els = converted(f, coerce_student)
            file_bad = any(inv for _, _, inv in els)
            any_file_bad |= file_bad
            for pos, s, inv in els:
                key = (f["file_id"], pos)
                if inv:
                    rejects[key] = "invalid_value"
                elif rooms_bad or file_bad:
                    rejects[key] = "batch_rejected"
                elif any(s[k] is None for k in ("id", "name", "birthday", "sex", "room")):
                    rejects[key] = "null_field"
                elif s["room"] not in rooms:
                    rejects[key] = "unknown_room"
                elif s["id"] in students:
                    rejects[key] = "id_taken"
                else:
                    students[s["id"]] = s
                    added_s += 1
        status = "rooms_rejected" if rooms_bad else ("students_rejected" if any_file_bad else "loaded")
        log[run] = (status, added_r, added_s)
    return rooms, students, rejects, log


def sequential_stream(kept_rooms, kept_students, room_rows, student_rows, removals=()):
    """Load in order of arrival (then rooms, students, removals, then seq); runs are judged as a whole.

    Returns (rooms {id: name}, students {id: row}, rejects {(source, seq): reason}).
    """
    rooms = {int(r["id"]): r["name"] for r in kept_rooms}
    students = {int(s["id"]): dict(s) for s in kept_students}
    rejects = {}
    rc = [dict(coerce_room(r), at=r["received_at"], kind=0) for r in distinct_by_seq(room_rows)]
    sc = [dict(coerce_student(r), at=r["received_at"], kind=1) for r in distinct_by_seq(student_rows)]
    gone = [{"at": r["requested_at"], "kind": 2, "seq": r["removal_id"], "room": r["room_id"]} for r in removals]
    rooms_bad = {r["batch_id"] for r in rc if r["invalid"]}
    students_bad = {s["batch_id"] for s in sc if s["invalid"]}
    for row in sorted(rc + sc + gone, key=lambda r: (r["at"], r["kind"], r["seq"])):
        if row["kind"] == 2:
            if rooms.pop(row["room"], None) is not None:
                students = {i: s for i, s in students.items() if int(s["room"]) != row["room"]}
            continue
        source, fields = (("rooms", ("id", "name")), ("students", ("id", "name", "birthday", "sex", "room")))[row["kind"]]
        reason = None
        if row["invalid"]:
            reason = "invalid_value"
        elif row["batch_id"] in rooms_bad or source == "students" and row["batch_id"] in students_bad:
            reason = "batch_rejected"
        elif any(row[k] is None for k in fields):
            reason = "null_field"
        elif source == "students" and row["room"] not in rooms:
            reason = "unknown_room"
        elif row["id"] in (rooms if source == "rooms" else students):
            reason = "id_taken"
        elif source == "rooms" and fold(row["name"]) in {fold(name) for name in rooms.values()}:
            reason = "name_taken"
        elif source == "rooms":
            rooms[row["id"]] = row["name"]
        else:
            students[row["id"]] = row
        if reason:
            rejects[source, row["seq"]] = reason
    return rooms, students, rejects
