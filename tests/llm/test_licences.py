"""Test that licence matching ignores formatting but is sensitive to wording changes."""

import textwrap
from importlib.metadata import files

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, collect_sorted_tuples
from tourcube.llm import queries
from tourcube.llm.licence_texts import TEXTS, iter_known_wordings
from tourcube.llm.licences import read_catalogue, scan_licences


def collect_licence_matches(spark, texts, catalogue_df=None) -> list[tuple]:
    matches_df = scan_licences(
        with_conflicting_columns(documents(spark, texts)), catalogue_df
    )
    return [
        row[1:]
        for row in collect_sorted_tuples(
            matches_df, "doc_id", "text_licence", "licences"
        )
    ]


def test_each_known_wording_matches_only_its_licence(spark):
    licences, texts = zip(*iter_known_wordings())
    assert collect_licence_matches(spark, texts) == [
        (licence, [licence]) for licence in licences
    ]


def test_ignores_formatting_differences(spark):
    # The copyright holders are fictional.
    mit, bsd = TEXTS["MIT"], TEXTS["BSD-2-Clause"]
    variants = [
        mit.upper(),
        f"MIT Licence\r\n\r\nCopyright (c) 2021 Example Ltd.\r\n\r\n{mit}",
        textwrap.indent(f"© 1999-2004 A. Nobody\n\n{textwrap.fill(mit, 22)}", " * "),
        mit.replace("sublicense", "sub-licence")
        .replace("HOLDERS", "OWNERS")
        .replace('"', "”"),
        mit.replace(" and ", " & "),
    ]
    assert collect_licence_matches(spark, variants) == [("MIT", ["MIT"])] * len(
        variants
    )
    bulleted = bsd.replace("1. ", "* ").replace("2. ", "(b) ")
    with_copyright = f"Copyright 2003 Example Ltd.\nAll rights reserved.\n\n{bulleted}"
    assert collect_licence_matches(spark, [with_copyright]) == [
        ("BSD-2-Clause", ["BSD-2-Clause"])
    ]


def test_modified_wording_does_not_match(spark):
    texts = [
        TEXTS["MIT"].replace("without\nrestriction", "with\nrestriction"),
        TEXTS["MIT"] + " The Software shall not be sold.",
        "Not released under the MIT License.",
        "Licensed under CC BY-NC 3.0",
    ]
    assert collect_licence_matches(spark, texts) == [(None, [])] * len(texts)


def test_matches_paragraphs_and_lines_in_long_text(spark):
    filler = " ".join(generate_words(1, 100_000))
    text = f"{filler}\n\n{TEXTS['ISC']}\n\n{filler}\nLicensed under CC BY-NC 4.0.\n" * 2
    assert collect_licence_matches(spark, [text]) == [(None, ["CC-BY-NC-4.0", "ISC"])]


def test_matches_apache_licence_with_and_without_appendix(spark):
    # PyArrow's licence file begins with the Apache licence.
    pyarrow_licence = next(
        file for file in files("pyarrow") if file.name == "LICENSE.txt"
    ).read_text()
    end_markers = "limitations under the License.", "END OF TERMS AND CONDITIONS"
    full_text, terms = (
        "".join(pyarrow_licence.partition(marker)[:2]) for marker in end_markers
    )
    with_copyright = full_text.replace(
        "[yyyy] [name of copyright owner]", "2021 Example Ltd."
    )
    matches = collect_licence_matches(
        spark,
        [
            full_text,
            terms.upper(),
            with_copyright,
            full_text.replace("irrevoc", "revoc"),
        ],
    )
    assert matches == [("Apache-2.0", ["Apache-2.0"])] * 3 + [(None, [])]


def test_reads_catalogue_from_directory(spark, tmp_path):
    # The licences are fictional.
    (tmp_path / "Share-1.0.txt").write_text(
        "Copyright <year> <owner>\n\nShare it.\n\nBe kind.\n"
    )
    (tmp_path / "Keep-2.1").write_text("Keep it.")
    catalogue_df = read_catalogue(spark, str(tmp_path))
    matches = collect_licence_matches(
        spark, ["share it, be kind", "KEEP IT", "Share it."], catalogue_df
    )
    assert [licence for licence, _ in matches] == ["Share-1.0", "Keep-2.1", None]


def test_custom_catalogue_with_ties_and_nulls(spark):
    wordings = [
        ("B", "Use it."),
        ("A", "USE IT"),
        ("A", "use it"),
        ("C", None),
        (None, "other"),
    ]
    catalogue_df = spark.createDataFrame(wordings, "licence string, text string")
    matches = collect_licence_matches(
        spark, ["Use it!", "", "other", TEXTS["MIT"]], catalogue_df
    )
    assert matches == [("A", ["A", "B"]), (None, []), (None, []), (None, [])]


def test_handles_edge_cases_and_duplicates(spark):
    assert collect_licence_matches(spark, EDGE_CASE_TEXTS) == [(None, [])] * len(
        EDGE_CASE_TEXTS
    )
    notice = "Released under the MIT License."
    assert (
        collect_licence_matches(spark, [(1, notice), (1, notice), (None, notice)])
        == [("MIT", ["MIT"])] * 2
    )
    assert collect_licence_matches(spark, []) == []


def test_plan_uses_broadcast_join_and_no_python_udfs(spark, sample_dir):
    plan = get_physical_plan(queries.document_licences(spark, sample_dir))
    assert "BroadcastHashJoin" in plan
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "RDD"))
