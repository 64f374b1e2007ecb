"""Small input tables that cover every outcome and many edge cases.

All data is synthetic, including the products, IDs, misspellings and corrupted texts.
"""

import random
from datetime import UTC, date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from termlink.sources.schemas import MOIETY_COLUMNS, PARSED_FIELDS, VERDICT_COLUMNS

VTM = [
    ("901", "Paravex", "91", None),
    ("1001", "Codrine", None, None),
    ("1101", "Paravex + Codrine", None, None),
    ("1201", "Calzium", None, None),
    ("1301", "Calzium carbonate", "1201", None),
    ("1401", "Sodium chloride", None, None),
    ("1501", "Glucose", None, None),
    ("1601", "Tacrolivane hydrochloride", "93", None),
    ("1701", "Tacrolivine hydrochloride", None, None),
    ("1801", "Retirol", None, 0),
    ("1901", "Levothirane", "91", None),
    ("93", "Tacrolivane", "94", 1),
    ("94", "Tacrolivane", "95", 1),
    ("95", "Tacrolivane", "96", 1),
    ("97", "Loopine", "98", 1),
    ("98", "Loopine", "97", 1),
]

VMP = [
    ("902", "901", "Paravex 500mg tablets", "Paravex tablets BP 500mg", "92", None),
    ("1002", "901", "Paravex 250mg tablets", None, None, None),
    ("1102", "901", "Paravex 120mg/5ml oral solution sugar free", None, None, None),
    ("1202", "901", "Paravex 10mg/ml injection vials", None, None, None),
    ("1302", "901", "Paravex 500mg MR capsules", None, None, None),
    ("1402", "901", "Paravex 500mg modified-release capsules", None, None, None),
    ("1502", "1001", "Codrine 30mg tablets", "Codeine phosphate", None, None),
    ("1602", "1001", "Codrine 30mg tablets", None, None, 1),
    ("1702", "1101", "Paravex 500mg / Codrine 8mg tablets", None, None, None),
    ("1802", "1301", "Calzium carbonate 1.5g chewable tablets", None, None, None),
    ("1902", "1301", "Calzium carbonate 600mg tablets", None, None, None),
    ("2002", "1201", "Calzium 600mg capsules", None, None, None),
    ("2102", "1401", "Sodium chloride 0.9% infusion 1litre bags", None, None, None),
    (
        "2202",
        "1501",
        "Glucose 5% / Sodium chloride 0.45% infusion 500ml bags",
        None,
        None,
        None,
    ),
    ("2302", "1601", "Tacrolivane hydrochloride 0.03% eye ointment", None, None, None),
    (
        "2402",
        "1701",
        "Tacrolivine hydrochloride 5mg gastro-resistant tablets",
        None,
        None,
        None,
    ),
    ("2502", None, "Aquafoam dressing 5cm x 5cm", None, None, None),
    ("2602", None, "Aquafoam dressing 8cm x 8cm", None, None, None),
    ("2702", "1801", "Retirol 1% cream", None, None, None),
    (
        "2802",
        "1901",
        "Levothirane (anhydrous) 50microgram oral tablets",
        None,
        None,
        None,
    ),
]

AMP = [
    ("903", "902", "Paravex 500mg tablets", None, None),
    ("1003", "902", "PARAVEX 500mg Tablets", None, None),
    ("1103", "902", "Panavix 500mg tablets", "Panavix Classic", None),
    ("1203", "1002", "Panavix 250mg tablets", "Cosopt", None),
    ("1303", "1102", "Kidvex 120mg/5ml oral solution sugar free", None, None),
    ("1403", "1102", "Kidvex 120mg/5ml oral solution sugar free", None, None),
    ("1503", "1902", "Adzal-D3 600mg tablets", None, None),
    ("1603", "1502", "Codrix 30mg tablets", None, 0),
    ("1703", "7702", "Orphanex 2mg capsules", None, None),
    ("1803", "1602", "Orphanex 2mg capsules", None, None),
    ("1903", "2502", "Aquacell Ag dressing", None, None),
    ("2003", "2602", "Aquacell Ag+ dressing", None, None),
    ("2103", "2302", "Tacrolivane hydrochloride 0.03% eye ointment", None, None),
]


def parsed(concept_id, moieties, doseform, svn=None, svu=None, **overrides):
    id_level, product_rows = (
        ("VPID", VMP) if concept_id.endswith("2") else ("APID", AMP)
    )
    term = next(
        (row[2] for row in product_rows if row[0] == concept_id), "Ghostol 1mg tablets"
    )
    fields = {
        "term": term,
        **dict(zip(MOIETY_COLUMNS, moieties)),
        "doseform": doseform,
        "svn": svn,
        "svu": svu,
        **overrides,
    }
    return concept_id, id_level, *(fields.get(name) for name in PARSED_FIELDS)


PARSED = [
    parsed("902", ["Paravex"], "tablets", "500", "mg"),
    parsed("1002", ["Paravex"], "tablets", "250", "mg"),
    parsed("1102", ["Paravex"], "oral solution", "120", "mg", svd="5", sdu="ml"),
    parsed("1202", ["Paravex"], "injection", "10", "mgml"),
    parsed("1502", ["Codrine"], "tablets", "30", "mg"),
    parsed("1502", ["Codrine"], "tablets", "30", "mg"),
    parsed("1602", ["Codrine"], "tablets", "30", "mg"),
    parsed(
        "1702",
        ["Paravex", None, "Codrine"],
        "tablets",
        "500",
        "mg",
        svn_2="8",
        svu_2="mg",
    ),
    parsed("1802", ["Calzium carbonate"], "chewable tablets", "1.5", "g"),
    parsed("1902", ["Calzium carbonate"], "tablets", "600", "mg"),
    parsed("2002", ["Calzium"], "capsules", "600", "mg"),
    parsed("2102", ["Sodium chloride"], "infusion", "0.9", "%"),
    parsed("2202", ["Glucose", "Sodium chloride"], "infusion", "5", "%"),
    parsed("2302", ["Tacrolivane hydrochloride"], "ointment", "0.03", "%", site="eye"),
    parsed(
        "2402", ["Tacrolivine hydrochloride"], "gastro-resistant tablets", "5", "mg"
    ),
    parsed("2502", ["Aquafoam"], "dressing"),
    parsed("2602", ["Aquafoam"], "dressing"),
    parsed("2702", ["Retirol (micronised) 1%"], "cream", "1", "%"),
    parsed("2702", ["Orange"], "cream"),
    parsed("2702", [None], "cream"),
    parsed("2702", ["++"], None),
    parsed("903", ["Paravex"], "tablets", "500", "mg"),
    parsed("1003", ["Paravex"], "tablets", "500", "mg", term="Paravex 500mg tablets"),
    parsed("1103", ["Panavix"], "tablets", "500", "mg"),
    parsed("1103", ["Panavix"], "tablets", "50", "mg", term="Panavix 50mg tablets"),
    parsed("1203", ["Panavix"], "tablets", "250", "mg"),
    parsed("1303", ["Kidvex"], "oral solution", "120", "mg"),
    parsed("1403", ["Kidvex"], "solution", "120", "mg"),
    parsed("1503", ["Adzal-D3"], "tablets", "600", "mg"),
    parsed("1603", ["Codrix"], "tablets", "30", "mg"),
    parsed("1903", ["Aquacell"], "dressing"),
    parsed("2003", ["Aquacell"], "dressing"),
    parsed("8803", ["Ghostol"], "tablets", "1", "mg"),
]

VOCABULARY = [
    *(
        (form, "form")
        for form in (
            "Tablet",
            "Capsule",
            "Cream",
            "Oral solution",
            "Ear/eye drops",
            "Dressing",
            "Tablet",
        )
    ),
    *((route, "route") for route in ("Oral", "Feeding-line")),
    *((unit, "unit") for unit in ("mg", "ml", "tablet", "unit/ml", "patient's pack")),
]

NAME_CHANGES = [
    (3, "paravox", "paravex", False),
    (1, "adzal d3", "adzal-d3", True),
    (2, "pharavox", "paravox", False),
    (4, "thirane", "levothirane", False),
    (5, "", "nothing", False),
    (7, "c.d (x)", "$1 \\codrine", False),
]

# Each line holds pipe-delimited texts that exercise one matching step or rule.
_TEXT_GROUPS = (
    "Tablets 500MG PHARAVOX|paravex|paravex 500mg|paravex 500mg s/r capsule|paravex & codrine",
    "panavix classic|paravex tablet bp 500mg|codeine phosphate|cosopt",
    "adzal d3 600mg tablet|xadzal d3|thirane|levothirane thirane|c.d (x) 30mg",
    "panavix 500mg tablets nocte|paravex 250mg tablets stat|paravex 500mg tablets stat|codrine 30mg tablets stat",
    "paravex 500mg and codrine 8mg tablets prn|ghostol 1mg tablets",
    "tacrolivane hydrochloride 0.03% ointment thinly|tacrolivane hydrochloride 0.03% eye ointment thinly",
    "panavix and calzium|adzal-d3 (calzium) 500mg|calzium carbonate 500mg",
    "paravex 240 mg in 50ml sodium chloride|paravex 2% in 50ml saline|paravex 2% in 50ml cream",
    "paravex 1mg + 2mg + 3mg + 4mg|a 1mg + 2mg 5ml + 3mg|x .7 0.54.67 50ml-1g",
    "glucose 5% / sodium chloride 0.45% infusoin 500ml bags",
    "kidvx 120mg/5ml oral solution sf x|kidvex sf oral solution|unknown gf bread|kidvex solution sugar-free",
    "tacrolivane hydrochloride bp|tacrolivane hydrochloride 0.03 % ointment (30g)|tacrolivine hydrochloride 5mg e/c",
    "paravex 750mg tablets|panavix 125mg tablets|aquafoam dressing|aquacell ag+ dressing large|aquacell ag ribbon",
    "paravex 10mg/ml injection ampoules|paravex 10mg/ml injecton vials|calzium carbonate 1.5g chewble tablets",
    "paravx 500mg tablets|paravx 600mg tablets|calzum carbonate|panavx 250mg tablets|orphanx 2mg capsules",
    "levothirame 25mcg|aquafaom|retirol 2%|oral tablets|extra strong|zzqq 554|parrot",
    "freetext medication|vitamin d|vitamin a oil|vitamin d3 400unit|water for x + y|as required|requiredé",
    "macrogol 3350 with added electrolytes|macrogol+electrolyte|macrogol without electrolytes",
    "macrogol and  other electrolytes|macrogol and polyelectrolytes|macrogol with some  electrolytes",
    "<![CDATA[retirol 1% topical cream]]>|codrine 2%-0.1%-0.5%",
    "sodium chloride 0.9% infusion 1,000 ml bags|nicotex 7mg in 24hr patch|morphex 10 mg in 1ml 2nd dose",
    "paravex 500mg tablets|paravex\t500mg  tablets |β-paravex 500µg|Parévex® 250μg|😀 paravex|émr",
    "İcapsule ½tablet 𝐀sf sf𝐀 😀sf|𝐀adzal d3|required²|𝐀mr 😀mr",
    "tablets paravex 500mg|paravex 500mg tablest|paravex 500mg tablet|paravex paravex paravex",
    'paravex (a\nb) (c) d (e)|it\'s a \\ ${x} "q"|???|***| |',
    "syringe pump: codrine 30mg over 24 hours." + " see chart and review" * 12,
)
TEXTS = [row[2] for row in VMP[::3] + AMP[::2]] + "|".join(_TEXT_GROUPS).split("|")

REVIEWS = [
    ("paravex 500mg tablets", " ", "902", "paravex 500mg tablets", "1"),
    ("paravex 500mg tablets", " ", "1002", "paravex 250mg tablets", "3"),
    ("paravx 500mg tablets", " ", "92", "paravex 500mg tablets", "1"),
    ("paravex 750mg tablets", " ", "902", "paravex 500mg tablets", "1"),
    ("paravex", None, "901", "paravex", "1"),
    ("paravex", None, "901", "paravex", " 3"),
    ("paravex", "", "901", "paravex", "2 "),
    ("panavix classic", " ", "1103", "panavix 500mg tablets", "4"),
    ("Calzum Carbonate", " ", "1301", "calzium carbonate", "3"),
    (
        "paravex 10mg/ml injection ampoules",
        " ",
        "1202",
        "paravex 10mg/ml injection vials",
        "3",
    ),
    ("kidvex sugar free", " ", "1303", "kidvex", "n/a"),
    ("zzqq 554", " ", "901", "paravex", "1"),
    ("never sent", " ", "901", "paravex", "1"),
    ("Parévex® .5μg", " ", None, "parévex 0.5μg tablets and much more besides", "3"),
    ("???", " ", "901", "***", None),
    ("", " ", "901", "", "1"),
    (None, None, None, "paravex", "3"),
    ("cosopt", " ", "1203", None, "2"),
]

GROUND_TRUTH = [
    *(
        ("PARAVEX 500mg Tablets", code)
        for code in ("902", "902", "92", "901", "1001", "n/a", None)
    ),
    *(("no such text", code) for code in ("91", "96", "94", "97", "1201", "1602")),
    ("ghostol 1mg tablets", "901"),
    (None, "902"),
]

START = datetime(2024, 12, 28, 18, tzinfo=UTC)
SUBMISSIONS = [f"s{n}" for n in range(8)]

REQUESTS = [
    *(
        (feed, submission, 3000, date(2025, 1, 1))
        for feed in ("source_a", "source_b")
        for submission in SUBMISSIONS[:7]
    ),
    ("source_a", "s2", None, None),
    ("source_b", "s2", 4000, None),
    ("source_a", "s5", 20_000, None),
    ("source_a", "s1-no-rows", None, None),
    ("source_b", "s9-no-rows", 0, None),
]

RESPONSES = [
    (feed, submission, START + timedelta(hours=hour), status)
    for feed, submission, hour, status in (
        ("source_a", "s0", 1, "running_final_batch"),
        ("source_a", "s0", 1, "success"),
        ("source_b", "s0", 2, "success"),
        ("source_b", "s0", 3, "running"),
        ("source_a", "s1", 4, "success"),
        ("source_a", "s1-no-rows", 4, "success"),
        ("source_b", "s2", 5, "running"),
        ("source_b", "s2", 5, "running"),
        ("source_b", "s2", 6, "running_final_batch"),
        ("source_b", "s3", 7, "running"),
        ("source_b", "s3", 8, "processing"),
        ("source_a", "s4", 9, "paused"),
        ("source_a", "s4", 9, "Success"),
        ("source_a", "", 9, "success"),
    )
]

CURATED_BASELINE = [
    ("PARAVEX", " ", "91"),
    ("paravex", " ", "1001"),
    ("paravex", "", "902"),
    ("paravex", None, "1001"),
    ("paravex", "tablets", "not an id"),
    ("paravex 500mg", "tablets", None),
    ("parrot", " ", None),
    ("only in the first feed", " ", "901"),
    ("in no feed", " ", "901"),
    (None, " ", "901"),
]

# Cases: valid but stale, present in both result tables, duplicated, withdrawn (three variants), and absent from all feeds.
EARLIER_RESULTS = [
    ("paravex", " ", "1001", "VTMID", "old step", None, 3, START),
    ("parrot", " ", None, None, None, "old reason", None, None),
    ("paravex", None, "901", "VTMID", "old step", None, 1, START),
    ("paravex", None, "901", None, None, "old reason", 2, START),
    *[("paravex", "", None, None, None, "old reason", 7, START)] * 3,
    ("paravex", "tablets", "1602", "VPID", "old step", None, 1, START),
    ("paravex", "cream", "91", "VTMID", "old step", None, 1, START),
    ("paravex 500mg", "cream", None, None, None, None, 1, START),
    *[("PARAVEX", " ", "1801", "VTMID", "old step", None, 1, START)] * 2,
]


def make_feed_rows(texts, forms):
    """Generate feed rows covering every text, with about a third skewed to one text, plus resent, duplicate and null-text rows."""
    rng, rows = random.Random(len(texts)), []
    for record_id, text in enumerate(
        texts + rng.choices(texts, k=60) + [None] * 8 + [TEXTS[0]] * len(texts)
    ):
        day = rng.randrange(len(SUBMISSIONS))
        received_at = START + timedelta(days=day)
        prescribed_at = rng.choice(
            [received_at, received_at - timedelta(days=30, hours=5), None]
        )
        meta = rng.choice(
            [
                None,
                {"event_id": "e1"},
                {
                    "event_id": f"e{record_id}",
                    "feed": {"system_name": "x", "release_no": day},
                },
            ]
        )
        form = (
            () if not forms else (" " if record_id < len(texts) else rng.choice(forms),)
        )
        org_code = rng.choice(["H1", "H1", "H2", None])
        rows.append(
            (
                record_id % (2 * len(texts)),
                SUBMISSIONS[day],
                org_code,
                text,
                *form,
                prescribed_at,
                received_at,
                meta,
            )
        )
    return rows + rows[:5]


def _schema(*columns):
    return pa.schema(
        [
            (column, pa.string()) if isinstance(column, str) else column
            for column in columns
        ]
    )


def _feed_schema(*text_columns):
    meta_type = pa.struct(
        [
            ("event_id", pa.string()),
            (
                "feed",
                pa.struct([("system_name", pa.string()), ("release_no", pa.int32())]),
            ),
        ]
    )
    timestamp_fields = (
        ("prescribed_at", _TIMESTAMP_TYPE),
        ("received_at", _TIMESTAMP_TYPE),
    )
    return _schema(
        ("record_id", pa.int64()),
        "submission_id",
        "org_code",
        *text_columns,
        *timestamp_fields,
        ("meta", meta_type),
    )


_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_INVALID_FIELD = ("invalid", pa.int64())
SCHEMAS = {
    "source_a": _feed_schema("drug"),
    "source_b": _feed_schema("medication_name_value", "form_in_text"),
    "vtm": _schema("vtmid", "nm", "vtmidprev", _INVALID_FIELD),
    "vmp": _schema("vpid", "vtmid", "nm", "nmprev", "vpidprev", _INVALID_FIELD),
    "amp": _schema("apid", "vpid", "nm", "nm_prev", _INVALID_FIELD),
    "parsed_products": _schema("concept_id", "id_level", *PARSED_FIELDS),
    "vocabulary": _schema("entry", "kind"),
    "name_changes": _schema(
        ("rule_no", pa.int64()), "old_name", "new_name", ("whole_word", pa.bool_())
    ),
    "requests": _schema(
        "dataset_id",
        "submission_id",
        ("distinct_records", pa.int64()),
        ("submission_date", pa.date32()),
    ),
    "responses": _schema(
        "dataset_id", "submission_id", ("run_date", _TIMESTAMP_TYPE), "status"
    ),
    "reviewed_matches": _schema(
        "description",
        "form_in_text",
        "match_id",
        "match_term",
        "score",
        "comments",
        "episode_name",
    ),
    "ground_truth": _schema("description", "ws_id"),
    "curated_baseline": _schema("description", "form_in_text", "match_id"),
    "earlier_results": _schema(
        "source_text",
        "dose_form",
        *VERDICT_COLUMNS,
        ("run_no", pa.int64()),
        ("match_datetime", _TIMESTAMP_TYPE),
    ),
    "earlier_requests": _schema(
        "dataset_id", "submission_id", ("submission_date", pa.date32())
    ),
    "earlier_responses": _schema("dataset_id", "submission_id", "status"),
}


def write_sample(output_dir, **overrides):
    """Write the sample tables as Parquet and return the directory path. Keyword arguments replace a table's rows."""
    forms = [None, "", " ", "Tablets", "Other (add comment)", "cream"]
    form_variant_rows = [
        (9000 + n, "s3", "H1", text, form, START, START, None)
        for n, form in enumerate(forms)
        for text in ("paravex", "paravex 500mg")
    ]
    tables = {
        "source_a": make_feed_rows(TEXTS[::2] + ["only in the first feed"], forms=None),
        "source_b": make_feed_rows(TEXTS, forms)
        + form_variant_rows
        + [(9100, "s8", "H3", None, " ", START, START, None)],
        "vtm": VTM,
        "vmp": VMP,
        "amp": AMP,
        "parsed_products": PARSED,
        "vocabulary": VOCABULARY,
        "name_changes": NAME_CHANGES,
        "requests": REQUESTS,
        "responses": RESPONSES,
        "reviewed_matches": REVIEWS,
        "ground_truth": GROUND_TRUTH,
        "curated_baseline": CURATED_BASELINE,
        "earlier_results": EARLIER_RESULTS,
        "earlier_requests": [(*row[:2], row[3]) for row in REQUESTS],
        "earlier_responses": [(*row[:2], row[3]) for row in RESPONSES],
    }
    for name, rows in (tables | overrides).items():
        schema = SCHEMAS[name]
        pq.write_table(
            pa.Table.from_pylist(
                [dict(zip(schema.names, row)) for row in rows], schema
            ),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
