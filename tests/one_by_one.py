"""The stores as plain dictionaries that take one request at a time, to compare the jobs with."""

from marklake.schemas import (
    ATTENDANCE_COLUMNS,
    MARK_LIMITS,
    MARK_COLUMNS,
    PROFILE_LENGTHS,
    SCORE_LENGTHS,
)

_PROFILE_FIELDS = ("name", "age", "gender", "email", "previous_gpa")


def _get_non_null_fields(request: dict, fields) -> dict:
    return {name: request[name] for name in fields if request.get(name) is not None}


def _exceeds_max_length(values: dict, limits: dict) -> bool:
    return any(len(values.get(name) or "") > limit for name, limit in limits.items())


def replay_profiles(students: list[dict], requests: list[dict]) -> tuple[dict, dict]:
    """The final row of each student, and the outcome of each request."""
    store = {row["student_id"]: {**row, "patches_applied": 0} for row in students}

    def fault(key, values):
        if _exceeds_max_length(values, PROFILE_LENGTHS):
            return "too_long"
        others = (row.get("email") for other, row in store.items() if other != key)
        return (
            "email_taken" if "email" in values and values["email"] in others else None
        )

    def apply(request):
        key, op = request["student_id"], request["op"]
        if op == "create":
            values = _get_non_null_fields(request, (*_PROFILE_FIELDS, "role"))
            if key is None or "name" not in values:
                return "invalid"
            if refusal := "duplicate" if key in store else fault(key, values):
                return refusal
            fresh = {"role": "student", "status": "active", "is_deleted": False}
            store[key] = {"student_id": key, "patches_applied": 0, **fresh, **values}
            return "created"
        if op not in ("patch", "delete", "get"):
            return "unsupported"
        if store.get(key, {}).get("is_deleted") is not False:
            return "not_found"
        if op == "patch":
            values = _get_non_null_fields(request, (*_PROFILE_FIELDS, "status"))
            if refusal := fault(key, values):
                return refusal
            store[key].update(values, patches_applied=store[key]["patches_applied"] + 1)
            return "updated"
        store[key]["is_deleted"] = op == "delete"
        return "deleted" if op == "delete" else "found"

    in_order = sorted(requests, key=lambda request: request["request_id"])
    return store, {request["request_id"]: apply(request) for request in in_order}


def replay_scores(scores: list[dict], requests: list[dict]) -> tuple[dict, dict]:
    """The current score of each student who has one at the end, and each request's outcome."""
    by_age = sorted(scores, key=lambda row: row["score_id"])
    store = {
        row["student_id"]: dict(row) for row in by_age if row["is_deleted"] is False
    }

    def apply(request):
        key = request["student_id"]
        op = request["op"]
        sent = _get_non_null_fields(request, MARK_COLUMNS)
        in_range = all(0 <= value <= MARK_LIMITS[name] for name, value in sent.items())
        if op == "create":
            if key is None or len(sent) < len(MARK_COLUMNS) or not in_range:
                return "invalid"
            if key in store or _exceeds_max_length(request, SCORE_LENGTHS):
                return "duplicate" if key in store else "too_long"
            store[key] = {"student_id": key, "name": request.get("name")}
            store[key].update({name: round(value, 1) for name, value in sent.items()})
            store[key].update(
                {name: request.get(name) or 0 for name in ATTENDANCE_COLUMNS}
            )
            return "created"
        if op not in ("patch", "delete", "get"):
            return "unsupported"
        if key not in store:
            return "not_found"
        if op == "patch":
            store[key].update(
                _get_non_null_fields(request, MARK_COLUMNS + ATTENDANCE_COLUMNS)
                if in_range
                else {}
            )
            return "updated" if in_range else "invalid"
        return "deleted" if op == "delete" and store.pop(key) else "found"

    in_order = sorted(requests, key=lambda request: request["request_id"])
    return store, {request["request_id"]: apply(request) for request in in_order}
