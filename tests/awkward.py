"""Small test tables with edge-case rows and skewed keys.

All data is synthetic, including the intentionally malformed lines.
"""

import json
import random

from dinelens.sources.schemas import HOSPITAL_COLUMNS

TERMS = [
    *(
        "tea",
        "TEA",
        "tea*",
        "te*",
        "tea*",
        "ice cream",
        "ice*",
        "b.l.t",
        "half+half",
        "BBQ",
    ),
    *(
        "é*",
        "café",
        "борщ*",
        "餃子",
        "🙂",
        " pad",
        "a**",
        "o'clock",
        "back\\slash",
        "never",
    ),
    *("always", "", "*", None),
]
WORDS = [
    *(
        "tea",
        "Tea",
        "TEAS",
        "steak",
        "tea_pot",
        "tea2",
        "étea",
        "𝐀tea",
        "🙂tea",
        "tea🙂",
        "🙂",
    ),
    *(
        "ice cream",
        "ice  cream",
        "iced",
        "b.l.t",
        "bxlxt",
        "half+half+half",
        "bbq",
        "BBQ",
        "Été",
    ),
    *(
        "café",
        "café",
        "БОРЩА",
        "餃子",
        "焼餃子",
        ", pad",
        "a*b",
        "o'clock",
        "back\\slash",
    ),
    *("tea time", "tea\ntime", "tea½"),
]
ZIPS = ["01234", "1234", "01234 ", "55555", "77777", "88888", "99999", ""]
MEASURES = [
    *(
        None,
        "",
        "''",
        "-99",
        "-999999.0",
        "-9.9e1",
        " -999",
        "NaN",
        "Infinity",
        "1e999",
        "1,204.5",
    ),
    *(
        "40d",
        "0x40p0",
        "\t50",
        "50\n",
        " 88.5 ",
        "1.2e2",
        "+45.",
        ".5e2",
        "30",
        "29.99",
        "0",
        "-3",
    ),
]


def tables():
    rng = random.Random(5)
    users = [f"u{i:02}" for i in range(64)] + ["", "U00", "é", "𝐀", "￮", "b01"]
    businesses = [f"b{i:02}" for i in range(17)] + ["", "B00", "u01"]
    ids = [*users[:6], *users[-6:], *businesses[:6], None, "unknown"]
    reviews = _make_reviews(rng, users, businesses)
    return {
        "reviews": reviews + _make_sparse_reviews(),
        "businesses": _make_businesses(businesses),
        "hospital_reports": _make_hospital_reports(rng),
        "review_lines": _numbered(_make_review_lines(rng, users, businesses, reviews)),
        "business_lines": _numbered(_make_business_lines()),
        "hospital_lines": _make_hospital_lines(rng),
        "pair_requests": [
            (
                i,
                rng.choice(["user", "user", "business", "User", None]),
                *rng.choices(ids, k=2),
            )
            for i in range(300)
        ]
        + [(1000 + i, "business", "b01", "b00") for i in range(150)],
        "lexicon": [(100 - i, term) for i, term in enumerate(TERMS)],
        "target_users": [
            (user,) for user in ("u00", "u01", "u01", "u02", "", "b01", "nobody")
        ],
        "target_zips": [(code,) for code in ("01234", "01234", "", "55555", "nowhere")],
    }


def _text(rng):
    words = " ".join(rng.choices(WORDS, k=rng.randint(0, 6)))
    return f"{words} always ".ljust(rng.choice([252, 253, 300, 500]), ".") + rng.choice(
        ["tea", "..."]
    )


def _random_date(rng):
    if rng.random() < 0.08:
        return rng.choice(
            ["", None, "2021-13-01", "2021-02-30 10:00:00", "2021-3-4", "soon"]
        )
    return f"{rng.choice([2021, 2021, 2022])}-{rng.randint(1, 4):02}-{rng.choice([1, 9, 28]):02}"


def _make_reviews(rng, users, businesses):
    rows = []
    for user_idx, user in enumerate([*users, None]):
        for business_idx, business in enumerate([*businesses, None]):
            for _ in range(
                rng.choice([1, 1, 1, 2]) * (rng.random() < 0.95 - 0.027 * business_idx)
            ):
                stars = (
                    5
                    if user == "u02"
                    else rng.randint(1, 3) + 2 * ((user_idx + business_idx) % 2)
                )
                if rng.random() < 0.03:
                    stars = rng.choice([None, float("nan"), float("inf")])
                text = _text(rng) if rng.random() < 0.95 else rng.choice([None, ""])
                rows.append(
                    (f"r{len(rows)}", user, business, stars, _random_date(rng), text)
                )
    duplicates = [
        ("copy", "u03", "b00", 2.0, "2021-01-09", "ice tea always".ljust(300))
    ] * 500
    return rng.sample(rows + rows[:20] + duplicates, len(rows) + 520)


def _make_sparse_reviews():
    null_user_review = (
        "thin1",
        None,
        "new1",
        None,
        None,
        "ice cream always".ljust(256),
    )
    unrated_review = ("thin2", "u00", "new2", None, "soon", "tea always".ljust(300))
    return [
        null_user_review,
        null_user_review,
        unrated_review,
        ("thin3", "u05", "new3", 3.0, "2021-01-01", "-" * 300),
    ]


def _make_businesses(ids):
    states = ["QA", "QA", "QB", "", None]
    rows = [
        (business_id, "name", "city", states[i % 5], ZIPS[i % 8])
        for i, business_id in enumerate(ids[:-1])
    ]
    return [
        *rows,
        rows[0],
        ("b00", None, None, "QC", "55555"),
        ("b01", None, None, None, None),
    ]


def _make_hospital_report(rng, hospital_idx):
    def random_measure(low, high):
        return (
            rng.choice(MEASURES) if rng.random() < 0.3 else str(rng.randint(low, high))
        )

    fields = dict.fromkeys(HOSPITAL_COLUMNS, "x")
    fields.update(
        hospital_pk=(
            f"h{hospital_idx}" if rng.random() < 0.95 else rng.choice([None, ""])
        ),
        collection_week=_random_date(rng),
        zip_code=(
            ZIPS[hospital_idx % 6]
            if rng.random() < 0.9
            else rng.choice([None, "-99", "00000"])
        ),
        total_beds=random_measure(25, 90),
        inpatient=random_measure(5, 60),
    )
    return tuple(fields.values())


def _make_hospital_reports(rng):
    rows = [_make_hospital_report(rng, i % 14) for i in range(400)]
    return [
        HOSPITAL_COLUMNS,
        *rows,
        HOSPITAL_COLUMNS,
        *(_make_hospital_report(rng, 0) for _ in range(200)),
        *rows[:9],
    ]


def _make_review_lines(rng, users, businesses, reviews):
    def make_line(**overrides):
        review = {
            "review_id": rng.choice([f"n{rng.randrange(50)}", reviews[0][0]]),
            "user_id": rng.choice([*users, "newcomer"]),
            "business_id": rng.choice(businesses),
            "stars": rng.randint(1, 5),
            "text": _text(rng),
            "date": _random_date(rng),
        }
        return json.dumps({**review, **overrides}, ensure_ascii=rng.random() < 0.5)

    return [
        *(make_line() for _ in range(90)),
        *(
            make_line(stars="4"),
            make_line(stars=None),
            make_line(stars=True),
            make_line(user_id=7),
            make_line(text={"a": 1}),
        ),
        *(
            make_line(extra={"stars": "x"}),
            f" {make_line()} ",
            f"{make_line()} x",
            f"{make_line()},{make_line()}",
            make_line()[:-1],
        ),
        *(
            f"[{make_line()}]",
            make_line()[:-1] + ', "stars": 2.0}',
            make_line()[:-1] + ', "user_id": null}',
        ),
        *(
            make_line().replace('"stars"', '"Stars"'),
            "",
            "  ",
            "null",
            "5",
            "{}",
            "timed out",
        ),
    ]


def _make_business_lines():
    updates = [
        ("b02", "77777"),
        ("b02", "99999"),
        ("b02", 12345),
        ("b03", "55555"),
        ("b04", ""),
    ]
    updates += [("new", "01234"), (None, "01234"), ("b05", None)]
    return [
        json.dumps({"business_id": business_id, "postal_code": code})
        for business_id, code in updates
    ] + ["{"]


def _make_hospital_lines(rng):
    def to_unquoted_csv(fields):
        return ",".join(field or "" for field in fields).replace("\n", "")

    def to_quoted_csv(fields):
        return ",".join(f'"{field or ""}"' for field in fields).replace("\n", "")

    def make_records(count):
        return [
            rng.choice([to_unquoted_csv, to_quoted_csv])(
                _make_hospital_report(rng, rng.randrange(16))
            )
            for _ in range(count)
        ]

    header = to_unquoted_csv(HOSPITAL_COLUMNS)
    trailing_fields = ",x" * 16
    malformed = [
        '"open' + trailing_fields,
        '"a"b' + trailing_fields,
        'a"b' + trailing_fields,
        '"a,""b"""' + trailing_fields,
        "a,b",
        "",
        '""',
    ]
    files = {
        "a.csv": [
            header,
            *make_records(60),
            to_quoted_csv(HOSPITAL_COLUMNS),
            header,
            *malformed,
            trailing_fields * 2,
        ],
        "b.csv": [
            to_unquoted_csv([*HOSPITAL_COLUMNS[:15], "remark", "remark"]),
            *make_records(9),
            header,
            trailing_fields[2:],
        ],
        "c.csv": ['"broken', *make_records(3), '"broken'],
        "d.csv": ["", *make_records(3), ""],
    }
    return [
        (10 * i + file_idx, file_name, line)
        for file_idx, (file_name, lines) in enumerate(files.items())
        for i, line in enumerate(lines)
    ]


def _numbered(lines):
    return [(3 * i - 40, f"part-{i // 40}.json", line) for i, line in enumerate(lines)]
