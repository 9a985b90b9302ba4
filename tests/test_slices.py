"""Test balancing, the disclosure audit and cell suppression against pure Python references."""

import itertools
import random
from collections import defaultdict

import pytest

from tests.made_up import HOTEL, VILLA, stay
from tests.support import query, collect_sorted_tuples
from tourcube.datasets import ACCOMMODATIONS
from tourcube.estimates.balancing import balance_cells_to_totals, rake_cells
from tourcube.operators.cells import extract_accommodation_cells
from tourcube.quality import cover
from tourcube.quality.disclosure import infer_missing_values, withheld_cell_audit
from tourcube.quality.suppression import secondary_cell_suppression
from tourcube.sources.tables import read_table


def read_slices(data_dir: str, period_col: str) -> dict:
    """Return the maximum value per country and accommodation type, keyed by territory and period."""
    cells_sql = f"""-- uses: dataset_cells
        SELECT territory_code, {period_col}, country_code, code_1, max(obs_value) FROM dataset_cells
        WHERE dataset = 'tourist_accommodations' GROUP BY ALL"""
    slices = defaultdict(dict)
    for *codes, value in query(cells_sql, data_dir):
        if None not in codes:
            slices[tuple(codes[:2])][tuple(codes[2:])] = value
    return slices


def group_cells_by_axis(cells, axis: int) -> dict:
    groups = defaultdict(list)
    for cell in cells:
        groups[cell[axis]].append(cell)
    return groups


def get_total_key(code: str, axis: int) -> tuple[str, str]:
    return (code, "_T") if axis == 0 else ("_T", code)


def reference_balance(data_dir: str) -> dict:
    balanced = {}
    for slice_key, cells in read_slices(data_dir, "period_date").items():
        positive_cells = {
            cell: value for cell, value in cells.items() if (value or 0) > 0
        }
        detail_cells = {
            cell: value for cell, value in positive_cells.items() if "_T" not in cell
        }
        for axis in (0, 1) * 10:
            for code, group in group_cells_by_axis(detail_cells, axis).items():
                group_sum = sum(detail_cells[cell] for cell in group)
                for cell in group:
                    detail_cells[cell] *= (
                        positive_cells.get(get_total_key(code, axis), group_sum)
                        / group_sum
                    )
        balanced |= {
            (*slice_key, *cell, positive_cells[cell]): value
            for cell, value in detail_cells.items()
        }
    return balanced


def reference_audit(data_dir: str) -> list[tuple]:
    audit_rows = []
    for (territory, period), cells in read_slices(data_dir, "time_period_code").items():
        iteration_by_cell = {
            cell: None for cell, value in cells.items() if value is None
        }
        for iteration in itertools.count(1):
            solved = solve_single_unknowns(cells, 1) | solve_single_unknowns(cells, 0)
            if not solved:
                break
            cells |= solved
            iteration_by_cell |= dict.fromkeys(solved, iteration)
        audit_rows += [
            (territory, *cell, period, cells[cell], n)
            for cell, n in iteration_by_cell.items()
        ]
    return sorted(audit_rows)


def solve_single_unknowns(cells: dict, axis: int) -> dict:
    solved = {}
    for code, group in group_cells_by_axis(cells, axis).items():
        total_key, unknown = get_total_key(code, axis), [
            cell for cell in group if cells[cell] is None
        ]
        if total_key in cells and len(unknown) == 1:
            known_sum = sum(cells[cell] or 0 for cell in group if cell != total_key)
            solved[unknown[0]] = (
                known_sum if unknown == [total_key] else cells[total_key] - known_sum
            )
    return solved


def index_by_cell(balanced_df) -> dict:
    rows = collect_sorted_tuples(balanced_df)
    assert len({row[:4] for row in rows}) == len(rows)
    return {row[:5]: row[5] for row in rows}


@pytest.fixture
def uneven_dir(input_dir) -> str:
    """Create skewed synthetic slices: three large ones and a small one with a heavily duplicated cell."""
    rng = random.Random(5)
    cell_keys = itertools.product(["T1", "T2"], ["_T", *"ABCDEFGH"], ["_T", *"UVWXYZ"])
    rows = [
        stay(
            rng.choice([None, *rng.sample(range(900), 4)]),
            kind=k,
            territory=t,
            country=c,
        )
        for t, c, k in cell_keys
        if rng.random() < 0.95
    ]
    # Build an inference chain: solving each cell makes the next one solvable.
    chain_rows = [
        stay(None, kind=k, territory="T4", country=c)
        for c, k in ("AU", "BU", "BV", "CV")
    ]
    total_keys = [("A", "_T"), ("_T", "U"), ("B", "_T"), ("_T", "V")]
    known_keys = total_keys + [("A", str(i)) for i in range(20)]
    chain_rows += [stay(50, kind=k, territory="T4", country=c) for c, k in known_keys]
    small_slice_rows = [
        stay(None, territory="T3"),
        stay(700, kind="_T", territory="T3"),
    ]
    hot_key_rows = [stay(value, kind=VILLA, territory="T3") for value in range(500)]
    return input_dir(
        tourist_accommodations=rows + chain_rows + small_slice_rows + hot_key_rows
    )


def test_balancing_matches_python_reference(spark, any_dir):
    assert index_by_cell(balance_cells_to_totals(spark, any_dir)) == pytest.approx(
        reference_balance(any_dir)
    )


def test_audit_matches_python_reference(spark, any_dir):
    assert collect_sorted_tuples(
        withheld_cell_audit(spark, any_dir)
    ) == reference_audit(any_dir)


def test_large_slices_and_long_inference_chains_match_reference(spark, uneven_dir):
    cells_df = extract_accommodation_cells(
        read_table(spark, uneven_dir, ACCOMMODATIONS.name)
    )
    expected = reference_audit(uneven_dir)
    assert max(row[-1] or 0 for row in expected) >= 3
    assert collect_sorted_tuples(infer_missing_values(cells_df)) == expected
    assert index_by_cell(rake_cells(cells_df)) == pytest.approx(
        reference_balance(uneven_dir)
    )


def test_audit_prefers_country_total_and_keeps_large_values_exact(spark, input_dir):
    rows = [
        stay(None),
        stay(1, kind=VILLA),
        stay(2**62, kind="_T"),
        stay(5, country="_T"),
    ]
    audit_df = withheld_cell_audit(spark, input_dir(tourist_accommodations=rows))
    assert collect_sorted_tuples(audit_df) == [
        ("T1", "AA", HOTEL, "2019-Q1", 2**62 - 1, 1)
    ]


def test_audit_sums_exactly_beyond_64_bits_but_rejects_result_overflow(
    spark, input_dir
):
    rows = [stay(None), *(stay(2**63 - 1, kind=kind) for kind in "UV")]
    in_range_dir = input_dir(tourist_accommodations=[*rows, stay(2**63 - 1, kind="_T")])
    assert collect_sorted_tuples(
        withheld_cell_audit(spark, in_range_dir), "implied_value"
    ) == [(1 - 2**63,)]
    with pytest.raises(Exception, match="exceeds 64 bits"):
        withheld_cell_audit(
            spark, input_dir(tourist_accommodations=[*rows, stay(5, kind="_T")])
        )


def find_unrecoverable_cells(cells, unknown: set) -> set:
    values = {cell: None if cell in unknown else 1 for cell in cells}
    while solved := solve_single_unknowns(values, 1) | solve_single_unknowns(values, 0):
        values |= solved
    return {cell for cell in values if values[cell] is None}


def assert_minimal_suppression(
    cells, confidential: set, unknown: set, secondary: set
) -> None:
    assert not secondary & unknown and confidential <= find_unrecoverable_cells(
        cells, unknown | secondary
    )
    assert not any(
        confidential <= find_unrecoverable_cells(cells, unknown | secondary - {cell})
        for cell in secondary
    )


@pytest.mark.parametrize("steps", [cover.SEARCH_STEPS, 1])
def test_small_table_suppression_against_brute_force(monkeypatch, steps):
    monkeypatch.setattr(cover, "SEARCH_STEPS", steps)
    rng, sizes = random.Random(6), []
    for _ in range(150):
        cell_keys = itertools.product(["_T", *"ABC"], ["_T", *"UVW"])
        cells = [cell for cell in cell_keys if rng.random() < 0.8]
        confidential = set(rng.sample(cells, rng.randint(1, 4)))
        unknown = confidential | set(rng.sample(cells, rng.randint(0, 3)))
        table = cover.Table(cells)
        assert table.protectable == find_unrecoverable_cells(cells, set(cells))
        secondary, confidential = (
            table.cover(confidential, unknown),
            confidential & table.protectable,
        )
        assert_minimal_suppression(cells, confidential, unknown, secondary)
        optimal_size = next(
            size
            for size in itertools.count()
            for candidate in itertools.combinations(set(cells) - unknown, size)
            if confidential <= find_unrecoverable_cells(cells, unknown | set(candidate))
        )
        sizes.append((len(secondary), optimal_size))
    actual_size, optimal_size = map(sum, zip(*sizes))
    assert (
        actual_size == optimal_size if steps > 1 else actual_size <= 1.25 * optimal_size
    )


def test_published_cube_does_not_disclose_protectable_confidential_cells(
    spark, sample_dir, root
):
    suppression_rows = secondary_cell_suppression(spark, sample_dir, root).collect()
    slices, secondary_count = defaultdict(dict), 0
    for row in suppression_rows:
        slices[row.territory_code, row.time_period_code][row[1:3]] = row
    for slice_key, values in read_slices(sample_dir, "time_period_code").items():
        cells = slices.pop(slice_key)
        confidential, unprotectable, secondary = (
            {cell for cell in cells if cells[cell][i]} for i in (5, 6, 7)
        )
        assert {
            cell: row.tourists for cell, row in cells.items()
        } == values | dict.fromkeys(confidential)
        if confidential or secondary:
            unknown = {cell for cell, row in cells.items() if row.tourists is None}
            assert unprotectable == confidential - find_unrecoverable_cells(
                cells, set(cells)
            )
            assert_minimal_suppression(
                cells, confidential - unprotectable, unknown, secondary
            )
            secondary_count += len(secondary)
    assert secondary_count and not slices
    published_df = spark.read.parquet(f"{root}/publication/tourist_accommodations")
    assert collect_sorted_tuples(published_df) == sorted(
        (*row[:4], None if row[7] else row[4]) for row in suppression_rows
    )


def test_either_flag_on_any_row_marks_cell_confidential(spark, input_dir):
    rows = [stay(9), stay(1, confidencialidad_observacion_es="C")]
    rows += [
        stay(5, kind=VILLA, confidencialidad_observacion_en=""),
        stay(14, kind="_T"),
    ]
    rows.append(stay(3, kind="_T", country="BB", confidencialidad_observacion_en=" "))
    suppression_df = secondary_cell_suppression(
        spark, input_dir(tourist_accommodations=rows)
    )
    assert collect_sorted_tuples(
        suppression_df.drop("territory_code", "time_period_code")
    ) == [
        ("AA", VILLA, 5, False, False, True),
        ("AA", HOTEL, None, True, False, False),
        ("AA", "_T", 14, False, False, False),
        ("BB", "_T", None, True, True, False),
    ]
