import textwrap

from termlink.llm.license_texts import (
    ALL_RIGHTS_RESERVED,
    FULL_TEXTS,
    MIT,
    standard_texts,
)
from termlink.llm.licenses import scan_licenses, standard_licenses
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_words,
    with_clashing_columns,
)

LICENSE_SCHEMA = "license_id string, category string, text string"
BODY = " ".join(generate_words(1, 20_000))
NO_MATCH = ([], None, None)
WHOLE_MIT = (["MIT"], "permissive", "text")
BSD = FULL_TEXTS["BSD-3-Clause"].replace("1.", "*").replace("holder", "owner")
APACHE_HEADER = textwrap.indent(
    FULL_TEXTS["Apache-2.0"].replace("http:", "https:"), "# ", bool
)
GPL_NOTICE = "This work is licensed under the GNU General Public License, version 3."
TWO_NOTICES = "Released under the MIT License.\nLicensed under CC BY-NC 4.0."

# Expected scan result for each document. The documents and copyright holders are fictional.
CASES = {
    MIT: WHOLE_MIT,
    f"The MIT Licence\n\nCopyright (c) 2031 A. Nobody\n\n{MIT}\n": WHOLE_MIT,
    textwrap.fill(MIT.upper(), 12, break_long_words=False).replace('"', "“"): WHOLE_MIT,
    MIT.replace("sublicense", "sub-licence")
    .replace(" and ", " & ")
    .replace("\n", "\r\n"): WHOLE_MIT,
    f"© Nobody Ltd\nAll rights reserved.\n\n{BSD}": (
        ["BSD-3-Clause"],
        "permissive",
        "text",
    ),
    f"{APACHE_HEADER}\n\nimport nothing": (["Apache-2.0"], "permissive", "paragraph"),
    f"{BODY}\n{TWO_NOTICES}": (["CC-BY-NC-4.0", "MIT"], "restricted", "line"),
    f"{GPL_NOTICE}\n{BODY}": (["GPL-3.0"], "copyleft", "line"),
    "Some words.\nCopyright 2031 Nobody\nAll rights reserved.": (
        [ALL_RIGHTS_RESERVED],
        "restricted",
        "line",
    ),
    MIT.replace("free of charge", "for a fee"): NO_MATCH,
    f"{MIT} The Software shall not be used on Sundays.": NO_MATCH,
    "This is not released under the MIT License.": NO_MATCH,
    "Licensed under the Apache License, Version 1.1.": NO_MATCH,
    **dict.fromkeys(EDGE_CASE_TEXTS, NO_MATCH),
}


def test_matches_license_variants_but_not_modified_terms(spark):
    rows = [*enumerate(CASES), (None, MIT), (None, MIT)]
    scanned = scan_licenses(
        with_clashing_columns(create_documents_df(spark, rows)),
        standard_licenses(spark),
    )
    expected = [(doc_id, *CASES[text]) for doc_id, text in rows]
    assert_same_rows(scanned.drop("text_key"), expected)


def test_each_standard_text_matches_only_its_own_license(spark):
    catalog = list(standard_texts())
    scanned = scan_licenses(
        create_documents_df(spark, [(n, row[2]) for n, row in enumerate(catalog)]),
        standard_licenses(spark),
    )
    assert_same_rows(
        scanned.select("doc_id", "license_ids"),
        [(n, [row[0]]) for n, row in enumerate(catalog)],
    )


def test_handles_custom_catalog_with_edge_case_rows(spark, either_plan):
    rows = [
        ("A", "permissive", "Do as you like."),
        ("B", None, "do as you like"),
        ("C", None, "..."),
    ]
    catalog = spark.createDataFrame(
        [*rows, rows[0], ("D", None, None), (None, "copyleft", "nameless")],
        LICENSE_SCHEMA,
    )
    docs = create_documents_df(
        spark,
        [
            *((n, "DO AS YOU LIKE") for n in range(20)),
            (20, "!"),
            (21, "nameless"),
            (22, None),
        ],
    )
    expected = [
        (n, ["A", "B"], "permissive") if n < 20 else (n, [], None) for n in range(23)
    ]
    assert_same_rows(
        scan_licenses(docs, catalog).select("doc_id", "license_ids", "category"),
        expected,
    )


def test_handles_empty_documents_or_catalog(spark):
    empty_catalog = spark.createDataFrame([], LICENSE_SCHEMA)
    assert scan_licenses(create_documents_df(spark, []), empty_catalog).isEmpty()
    assert_same_rows(
        scan_licenses(create_documents_df(spark, [(1, MIT)]), empty_catalog).drop(
            "text_key"
        ),
        [(1, *NO_MATCH)],
    )
