"""Minimize secondary cell suppression in a single country-by-type table.

The table is modelled as a graph whose nodes are its lines (rows and columns) and whose edges are
its cells. A line with a total is an equation that can be solved if it has exactly one unknown cell.
A cell is therefore protected if and only if it belongs to a set of unknown cells in which no
equation has exactly one member.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Collection, Iterator

from tourcube.datasets import TOTAL

Cell = tuple[str, str]
Line = tuple[int, str]

# Maximum number of candidate cells to try after the first solution while looking for a smaller one.
SEARCH_STEPS = 5000


class Table:
    """The cell structure of a table, independent of its values."""

    def __init__(self, cells: Collection[Cell]) -> None:
        self._equations = {
            (axis, cell[axis])
            for cell in cells
            for axis in (0, 1)
            if cell[1 - axis] == TOTAL
        }
        self.protectable = self.hidden(cells)
        self._members = self._by_equation(self.protectable)

    def hidden(self, unknown: Collection[Cell]) -> set[Cell]:
        """Return the `unknown` cells that cannot be derived from the known cells."""
        unsolved = set(unknown)
        cells_by_line = self._by_equation(unknown)
        worklist = list(cells_by_line)
        while worklist:
            if len(cells_by_line[line := worklist.pop()]) == 1:
                (cell,) = cells_by_line[line]
                unsolved.remove(cell)
                for line in self._equations_of(cell):
                    cells_by_line[line].remove(cell)
                    worklist.append(line)
        return unsolved

    def cover(self, confidential: set[Cell], unknown: set[Cell]) -> set[Cell]:
        """Return known cells to suppress so that no protectable `confidential` cell is derivable.

        The result contains no redundant cells.
        """
        confidential = confidential & self.protectable
        secondary, is_optimal = self._search(
            confidential | self.hidden(unknown), unknown
        )
        for cell in () if is_optimal else sorted(secondary):
            if confidential <= self.hidden(unknown | secondary - {cell}):
                secondary.remove(cell)
        return secondary

    def _search(
        self, selected: set[Cell], unknown: set[Cell]
    ) -> tuple[set[Cell], bool]:
        """Extend `selected` by branch and bound until no equation has exactly one selected cell.

        Unknown cells have zero cost. Return the known cells to suppress and whether that solution
        is proven optimal.
        """
        line_counts = Counter(
            line for cell in selected for line in self._equations_of(cell)
        )
        exposed_lines = {line for line in line_counts if line_counts[line] == 1}
        free_cells = {line: cells & unknown for line, cells in self._members.items()}

        def toggle_cell(cell: Cell, delta: int) -> None:
            selected.symmetric_difference_update([cell])
            for line in self._equations_of(cell):
                line_counts[line] += delta
                (
                    exposed_lines.add
                    if line_counts[line] == 1
                    else exposed_lines.discard
                )(line)

        def min_remaining_cost() -> int:
            # A valid lower bound, since each cell lies on only one line per axis.
            axis_costs = Counter(
                line[0] for line in exposed_lines if free_cells[line] <= selected
            )
            return max(axis_costs.values(), default=0)

        def candidate_sort_key(cell: Cell) -> tuple:
            counts = [line_counts[line] for line in self._equations_of(cell)]
            estimated_cost = (cell not in unknown) + (
                counts.count(0) - counts.count(1)
            ) / 2
            return estimated_cost, cell.count(TOTAL), cell

        def iter_candidates() -> Iterator[Cell]:
            line = min(exposed_lines, key=lambda line: (len(self._members[line]), line))
            return iter(sorted(self._members[line] - selected, key=candidate_sort_key))

        if not exposed_lines:
            return set(), True
        best = set()
        best_cost = math.inf
        cost = 0
        steps = 0
        lower_bound = min_remaining_cost()
        path: list[Cell] = []
        candidate_stack = [iter_candidates()]
        while candidate_stack and best_cost > lower_bound and steps < SEARCH_STEPS:
            if len(path) == len(candidate_stack):
                cost -= path[-1] not in unknown
                toggle_cell(path.pop(), -1)
            if (cell := next(candidate_stack[-1], None)) is None:
                candidate_stack.pop()
                continue
            path.append(cell)
            toggle_cell(cell, 1)
            cost = cost + (cell not in unknown)
            steps = steps + (best_cost < math.inf)
            if cost + min_remaining_cost() >= best_cost:
                continue
            if exposed_lines:
                candidate_stack.append(iter_candidates())
            else:
                best, best_cost = selected - unknown, cost
        return best, steps < SEARCH_STEPS

    def _equations_of(self, cell: Cell) -> list[Line]:
        return [line for line in enumerate(cell) if line in self._equations]

    def _by_equation(self, cells: Collection[Cell]) -> dict[Line, set[Cell]]:
        cells_by_line = defaultdict(set)
        for cell in cells:
            for line in self._equations_of(cell):
                cells_by_line[line].add(cell)
        return cells_by_line
