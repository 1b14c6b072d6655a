"""Synthetic input tables with edge-case values, hot keys and malformed text."""

import random
from datetime import date, timedelta

from tests import factories

NAN = float("nan")

_LABELS = [
    "THEFT, PETTY (UNDER $950)",
    " theft, petty\t",
    "A (X) B (Y)",
    "OUTER (A (B) C) END",
    "UNCLOSED (FORM B",
    "(NOT DESCRIBED)",
    "TWO (LINE\nBREAK) LINES\r\nHERE",
    'SPANNER 12", "BIG"',
    '"',
    "YARD\\LANE\\",
    "*BUS STOP*",
    "* CRÈCHE, ÑANDÚ",
    "O'NEIL'S 7TH CLUB/BAT",
    "ЖИЛОЙ ДОМ 東京 😀X",
    " NO-BREAK SPACE ",
    "#1   GAP\tTAB  ",
    "DATA MISSING",
    "null",
    "X" * 300,
    " ",
    "",
]
_VALUES = {
    "time_occ": [
        "5",
        "0005",
        "60",
        "135",
        "136",
        "159",
        "200",
        "0930",
        "2135",
        "2136",
        "2335",
    ]
    + [
        "2336",
        "2359",
        "2400",
        "1275",
        "12345",
        "09:30",
        " 930",
        "930\n",
        "-100",
        "+930",
        "９",
        "",
    ],
    "area": ["01", "01", "02", "03", "2", "", "Data Missing"],
    "area_name": ["Harbour", "harbour", " Harbour", "Élan", "Zenith", "😀", "￮", ""],
    "rpt_dist_no": ["0101", "0101", "0102", "101", ""],
    "part_1_2": [1, 2, -(2**31)],
    "crm_cd": [100, 100, 100, 200, 300, -1, 2**31 - 1],
    "crm_cd_desc": _LABELS,
    "mocodes": [
        "0344",
        "0344 1822",
        "1822  0344 0344",
        " 0416 ",
        "1 2 3 4 5 6",
        "a\tb",
        " ",
        "",
    ],
    "vict_age": [-2, 0, 0, 1, 4, 5, 12, 13, 17, 18, 64, 65, 90, 95, 96, 100, 101],
    "vict_sex": ["M", "F", "X", "H", "-", "N", "m", "Male", "Unknown", ""],
    "vict_descent": [*"ABCDFGHIJKWXZ-Qw", "Black", "Others Races", ""],
    "premis_cd": ["101", "101.0", "102"],
    "premis_desc": _LABELS,
    "status": ["OP", "AR"],
    "status_desc": ["Open", "Arrest", "open ", "Data Missing", ""],
    "crm_cd_1": ["100", "99999999999"],
    "crm_cd_2": ["998", "9" * 25],
    "crm_cd_3": ["998", "2023-01-01"],
    "weapon_used_cd": ["400", "0400"],
    "weapon_desc": _LABELS,
    "cross_street": ["OAK   AV", " ", ""],
    "location": ["100  MAIN     ST", " 100 main st ", "7TH\t AV", *_LABELS[-8:]],
}
_DELAYS = [-400, -2, -1, 0, 0, 0, 1, 2, 3, 6, 7, 8, 29, 30, 31, 364, 365, 366]
_COORDINATES = [None, 0.0, -0.0, NAN, 90.0, -90.00001, 180.5, 0.00005, -0.0051]
_UNCONVERTIBLE = [
    "unk",
    "41,35",
    "2023-02-30",
    "2023",
    " 7",
    "7 ",
    "1.0",
    "NaN",
    "2147483648",
]
_UNCONVERTIBLE += ["1d", "01/05/2023"]
_FAILED_BODIES = [
    None,
    "",
    "<html>",
    '{"error":true}',
    '[{"dr_no":"1"',
    "[1]",
    "[null]",
    "[{}] x",
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    """Build all input tables deterministically, keyed by table name."""
    rng = random.Random(7)
    reports = [_make_random_report(rng) for _ in range(900)]
    # Rows that differ only in which column holds a value, or in where the field boundary falls.
    reports += [
        factories.report(crm_cd_2="998"),
        factories.report(crm_cd_3="998"),
        factories.report(crm_cd_2="99", crm_cd_3="8"),
        factories.report(crm_cd_2="998", crm_cd_3=""),
        dict.fromkeys(factories.report()),
    ]
    staged_reports = reports + [reports[0]] * 500 + rng.choices(reports, k=100)
    rng.shuffle(staged_reports)
    incoming_reports = rng.sample(reports, 150) + [
        _make_random_report(rng) for _ in range(250)
    ]
    return {
        "staged_reports": [
            {**row, "id": 3 * row["id"] - 100, "_c0": rng.choice([None, 7])}
            for row in factories.make_staged_rows(staged_reports)
        ],
        "weekly_updates": _make_updates(rng, incoming_reports),
        "feed_replies": _make_responses(rng, incoming_reports),
        "export_lines": _make_export_lines(rng, incoming_reports),
        "area_residents": [
            {"area": area, "residents": residents}
            for area, residents in [
                ("01", 1234),
                ("02", 0),
                ("2", None),
                ("", -5),
                ("99", 10),
            ]
        ],
    }


def _make_random_report(rng: random.Random) -> dict:
    def maybe_null(value):
        return None if rng.random() < 0.08 else value

    def random_coordinate(centre: float) -> float | None:
        if rng.random() < 0.15:
            return rng.choice(_COORDINATES)
        return centre + rng.randint(-25, 25) * rng.choice([1, 1, 8]) / 10_000

    days_ago = rng.randrange(rng.choice([40, 130, 1100]))
    occurred_date = date(2023, 12, 2) - timedelta(days=days_ago)
    return factories.report(
        dr_no=maybe_null(
            rng.choice(["0000000001", f"{rng.randrange(600):010d}", f"{days_ago}"])
        ),
        date_occ=maybe_null(occurred_date),
        date_rptd=maybe_null(occurred_date + timedelta(days=rng.choice(_DELAYS))),
        lat=random_coordinate(41.5),
        lon=random_coordinate(-37.5),
        **{name: maybe_null(rng.choice(values)) for name, values in _VALUES.items()},
    )


def _maybe_corrupt(rng: random.Random, report: dict) -> dict:
    column = rng.choice(["date_rptd", "date_occ", "part_1_2", "vict_age", "lat"])
    return (
        {**report, column: rng.choice(_UNCONVERTIBLE)} if rng.random() < 0.3 else report
    )


def _make_updates(rng: random.Random, reports: list[dict]) -> list[dict]:
    ids = rng.sample(range(10_000), len(reports))
    rows = [
        factories.update(i, rng.randrange(6), report) for i, report in zip(ids, reports)
    ]
    for row in rows:
        row["published_at"] += timedelta(hours=rng.choice([-7, -6, 0, 0, 20]))
    rows += rng.choices(rows, k=50) + [rows[0]] * 200
    rng.shuffle(rows)
    return rows


def _make_responses(rng: random.Random, reports: list[dict]) -> list[dict]:
    def make_pages() -> list[list[dict]]:
        records = [
            {**_maybe_corrupt(rng, r), "Area": "x"} for r in rng.sample(reports, 120)
        ]
        return [records[:50], records[40:90], [], records[80:]]

    run_dates = ["2023-09-01", "2023-09-01", "2023-11-01", "2023-12-01", "2024-01-01"]
    rows = [
        r
        for i, day in enumerate(run_dates)
        for r in factories.make_extract_rows(i, day, make_pages())
    ]
    for extract_id, body in enumerate(_FAILED_BODIES, start=10):
        run_date = rng.choice(["2023-10-01", "2023-11-01"])
        rows += factories.make_extract_rows(extract_id, run_date, [*make_pages(), body])
    rows += factories.make_extract_rows(20, "2023-08-01", [reports[:3]])
    rows += factories.make_extract_rows(21, "2023-07-01", [])
    rows += [
        {**row, "http_status": None}
        for row in factories.make_extract_rows(22, "2023-06-01", make_pages())
    ]
    rows += [
        {**row, "batch_size": 0}
        for row in factories.make_extract_rows(23, "2023-05-01", [[]])
    ]
    rows += [
        {**row, "page_no": None}
        for row in factories.make_extract_rows(24, "2023-05-01", make_pages())
    ]
    return rows


def _make_export_lines(rng: random.Random, reports: list[dict]) -> list[dict]:
    single_line_reports = [
        r for r in reports if not any("\n" in str(value) for value in r.values())
    ]
    valid_line = factories.make_csv_lines([factories.report()])[1]
    malformed_lines = [
        "",
        " ",
        valid_line[:40],
        valid_line[:75],
        f"{valid_line},extra",
        valid_line.rpartition(",")[0] + ',"cut',
    ]
    return [
        *factories.export(
            1,
            [_maybe_corrupt(rng, report) for report in single_line_reports]
            + malformed_lines,
        ),
        *factories.export(2, single_line_reports[:40] + single_line_reports[:5]),
        *factories.export(
            3, [factories.report(crm_cd_1="99999999999", crm_cd_2="9" * 25)]
        ),
        *factories.export(4, malformed_lines),
    ]
