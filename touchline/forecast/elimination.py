"""Determine which teams can still finish first, accounting for matches between their rivals.

A team can finish first if some set of results leaves no team with more points. Each season has a *baseline*, in
which safe rivals win their matches and every other match is drawn. A team's best case differs from it only
in its *decisive results*: its own wins, and a few wins among its rivals.

With three points for a win the problem is NP-complete (Bernholt et al., 1999), so joins and aggregations reduce it:

1. A rival is safe if it could win all its matches without passing any unresolved team. Fixing those wins leaves its
   opponents fewer matches, which can make them safe in turn, so the graph is pruned iteratively.
2. The remaining graph is split into connected components, which are independent.
3. A component is resolved for a team if draws keep every rival from passing it, or if even draws award too many points.

The rest is solved by exhaustive backtracking, with a max-flow bound to prune infeasible branches. Teams outside a
component share one search of it if they have the same maximum points. A long-running search is split into branches,
which the next pass distributes across the cluster.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Generator
from contextlib import contextmanager
from functools import partial, reduce
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from touchline.functions.expressions import exprs, literal_table
from touchline.operators.groups import Batches, iter_groups, map_groups
from touchline.operators.skew import attach
from touchline.operators.staging import to_match_sides, open_fixtures
from touchline.operators.standings import SEASON_TEAM_KEYS
from touchline.operators.tables import compute_points_range
from touchline.ratings.pools import connected_components
from touchline.sources.partitions import get_task_slots
from touchline.sources.scratch import (
    materialize,
    materialize_with_metrics,
    stage_with_metrics,
)

# Keep pruning only while an iteration removes more than this fraction of the matches, to limit the iteration count.
_MIN_PRUNE_FRACTION = 0.1

# Most searches finish immediately, so the first pass replicates a component only once per this many searches.
_INITIAL_SEARCHES_PER_REPLICA = 32

# An unfinished search is split into at most this many branches.
_BRANCHING_FACTOR = 8

_COMPONENT_KEYS = ["season_id", "component"]
_MEMBER_KEYS = [*_COMPONENT_KEYS, "team_id"]

# A search checks whether a component can stay within ``max_points`` when ``member_id``, if set, wins all its matches.
_SEARCH_KEYS = [*_COMPONENT_KEYS, "max_points", "member_id"]

# A branch is a search checkpoint: the number of defeats ``tried`` at each depth, and the number of ``fixed`` depths.
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(_SEARCH_KEYS, pa.int64()),
        "wins": pa.list_(pa.struct({"match_id": pa.int64(), "winner_id": pa.int64()})),
        "unfinished": pa.list_(
            pa.struct({"tried": pa.list_(pa.int32()), "fixed": pa.int32()})
        ),
    }
)
_SearchResult = tuple[list[tuple[int, int]] | None, list[tuple[list[int], int]]]


def compute_elimination_proofs(
    matches: DataFrame, dead_ends_per_pass: int = 20_000
) -> DataFrame:
    """Return a ``verdict`` for each team in the validated matches, with one row per decisive result.

    The verdict is ``possible``, ``out_of_reach`` (the leader already has too many points) or ``squeezed_out``
    (some rival must end up with too many). A result is a ``match_id`` and its ``winner_id``, both null
    for a team that has none. Rows with the verdict ``baseline`` and a null team list the baseline's wins.

    A search is split after ``dead_ends_per_pass`` dead ends. This shortens tasks without affecting verdicts.
    """
    if dead_ends_per_pass < 1:
        raise ValueError("dead_ends_per_pass must be at least 1")
    sides = to_match_sides(materialize(matches.where("status <> 'CANCELLED'")))
    points_ranges = compute_points_range(sides).select(
        *SEASON_TEAM_KEYS, "total_points", "max_points"
    )
    leaders = points_ranges.groupBy("season_id").agg(
        *exprs("max(total_points) AS leader_points")
    )
    teams = materialize(attach(points_ranges, leaders, ["season_id"]))
    contenders = teams.where("max_points >= leader_points")
    remaining_sides = materialize(_get_remaining_sides(sides, contenders))
    contested_sides = remaining_sides.where("is_contested")

    # A team that can reach the highest total any rival gets from draws needs no wins among its rivals.
    contested_counts = contested_sides.groupBy(
        *SEASON_TEAM_KEYS, "total_points"
    ).count()
    draw_thresholds = materialize(
        contested_counts.groupBy("season_id").agg(
            *exprs("max(total_points + count) AS bar")
        )
    )
    unresolved_teams = attach(
        contenders, draw_thresholds, ["season_id"], "inner"
    ).where("max_points < bar")
    ceilings = materialize(
        unresolved_teams.groupBy("season_id").agg(*exprs("min(max_points) AS ceiling"))
    )
    core_sides, safe_rival_wins = _prune_safe_rivals(
        attach(contested_sides, ceilings, ["season_id"], "inner")
    )
    required_wins = materialize(
        _find_required_wins(
            unresolved_teams,
            materialize(_with_components(core_sides)),
            dead_ends_per_pass,
        )
    )
    eliminated = (
        required_wins.where("match_id IS NULL")
        .selectExpr(*SEASON_TEAM_KEYS, "'squeezed_out' AS finding")
        .distinct()
    )
    verdicts = teams.join(eliminated, list(SEASON_TEAM_KEYS), "left").selectExpr(
        *points_ranges.columns,
        "IF(max_points < leader_points, 'out_of_reach', coalesce(finding, 'possible')) AS verdict",
    )

    own_wins = remaining_sides.selectExpr(
        *SEASON_TEAM_KEYS, "match_id", "team_id AS winner_id"
    )
    decisive_results = own_wins.union(
        required_wins.where("match_id IS NOT NULL")
    ).selectExpr("*", "'possible' AS verdict")
    join_keys = [*SEASON_TEAM_KEYS, "verdict"]
    non_contender_wins = remaining_sides.where("is_contested IS NULL").select(
        "season_id", "match_id", "opponent_team_id"
    )
    baseline = safe_rival_wins.union(non_contender_wins).selectExpr(
        "*", "'baseline' AS verdict"
    )
    return (
        attach(
            verdicts, decisive_results.select(join_keys).distinct(), join_keys, "anti"
        )
        .unionByName(
            attach(decisive_results, verdicts, join_keys, "inner"),
            allowMissingColumns=True,
        )
        .unionByName(baseline, allowMissingColumns=True)
    )


def _get_remaining_sides(sides: DataFrame, contenders: DataFrame) -> DataFrame:
    """Return the contenders' sides of remaining matches, with their points and whether the opponent is a contender."""
    remaining_sides = open_fixtures(sides).select(
        *SEASON_TEAM_KEYS, "opponent_team_id", "match_id"
    )
    opponents = contenders.selectExpr(
        "season_id", "team_id AS opponent_team_id", "true AS is_contested"
    )
    return attach(
        attach(remaining_sides, contenders, SEASON_TEAM_KEYS, "inner"),
        opponents,
        ["season_id", "opponent_team_id"],
    )


def _prune_safe_rivals(sides: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Assign wins to rivals that cannot exceed their season's ``ceiling``. Return the undecided sides and those wins."""
    side_cols = [
        *SEASON_TEAM_KEYS,
        "opponent_team_id",
        "match_id",
        "total_points",
        "ceiling",
    ]
    wins = []
    while True:
        rivals = sides.groupBy(*SEASON_TEAM_KEYS, "total_points", "ceiling").count()
        safe_rivals = rivals.where("total_points + 3 * count <= ceiling")
        for team_col in ("team_id", "opponent_team_id"):
            safe_ids = safe_rivals.selectExpr(
                "season_id", f"team_id AS {team_col}", f"team_id AS harmless_{team_col}"
            )
            sides = attach(sides, safe_ids, ["season_id", team_col])
        staged, metrics = stage_with_metrics(
            sides.selectExpr(
                *side_cols,
                "least(harmless_team_id, harmless_opponent_team_id) AS winner_id",
            ),
            "count(*) AS sides",
            "count(winner_id) AS decided",
        )
        wins.append(
            staged.where("winner_id = team_id").select(
                "season_id", "match_id", "winner_id"
            )
        )
        sides = staged.where("winner_id IS NULL").select(*side_cols)
        if (
            not _MIN_PRUNE_FRACTION * metrics["sides"]
            < metrics["decided"]
            < metrics["sides"]
        ):
            return sides, reduce(DataFrame.union, wins)


def _with_components(sides: DataFrame) -> DataFrame:
    """Add the connected ``component`` of rivals that each side belongs to."""
    sides = sides.selectExpr("*", "concat_ws(' ', season_id, team_id) AS node")
    edges = sides.selectExpr(
        "node", "concat_ws(' ', season_id, opponent_team_id) AS neighbour"
    ).distinct()
    labels = connected_components(edges).selectExpr(
        "node", "bigint(substring_index(component, ' ', -1)) AS component"
    )
    return attach(sides, labels, ["node"], "inner").drop("node")


def _find_unresolved_components(
    unresolved_teams: DataFrame, sides: DataFrame
) -> DataFrame:
    """Pair each unresolved team with the components that draws alone do not resolve.

    ``hopeless`` flags those infeasible on total points: a match awards at least two, so all draws is the lower bound.
    """
    members = sides.groupBy(*_MEMBER_KEYS, "total_points", "ceiling").count()
    components = members.groupBy(*_COMPONENT_KEYS, "ceiling").agg(
        *exprs(
            "max(total_points + count) AS bar",
            "sum(total_points + count) AS given_out",
            "count(*) AS members",
        )
    )
    above_ceiling = components.where("ceiling < bar")
    team_components = attach(
        unresolved_teams.select(*SEASON_TEAM_KEYS, "max_points"),
        above_ceiling,
        ["season_id"],
        "inner",
    )
    member_contributions = members.selectExpr(
        *_MEMBER_KEYS, "team_id AS member_id", "total_points + 2 * count AS own_share"
    )
    return attach(
        team_components.where("max_points < bar"), member_contributions, _MEMBER_KEYS
    ).selectExpr(
        *_SEARCH_KEYS,
        "team_id",
        "given_out - coalesce(own_share, 0) > max_points * (members - int(member_id IS NOT NULL)) AS hopeless",
    )


def _find_required_wins(
    unresolved_teams: DataFrame, sides: DataFrame, dead_ends: int
) -> DataFrame:
    """Return the wins among rivals that each unresolved team needs, plus a null-match row per infeasible component."""
    subproblems, pending = materialize_with_metrics(
        _find_unresolved_components(unresolved_teams, sides),
        "count_if(NOT hopeless) AS searches",
    )
    searches = subproblems.where("NOT hopeless").select(*_SEARCH_KEYS).distinct()
    branches = searches.selectExpr(
        "*", "CAST(array() AS ARRAY<INT>) AS tried", "0 AS fixed"
    )
    pass_results = [
        literal_table(sides.sparkSession, [], from_arrow_schema(_SEARCH_RESULT_SCHEMA))
    ]
    branches_per_replica = _INITIAL_SEARCHES_PER_REPLICA
    while pending["searches"]:
        results = _run_search_pass(branches, sides, branches_per_replica, dead_ends)
        results, pending = stage_with_metrics(
            results, "count_if(size(unfinished) > 0) AS searches"
        )
        pass_results.append(results)
        unsolved = attach(
            results,
            results.where("wins IS NOT NULL").select(*_SEARCH_KEYS),
            _SEARCH_KEYS,
            "anti",
        )
        branches = unsolved.selectExpr(*_SEARCH_KEYS, "inline(unfinished)")
        branches_per_replica = 1
    solutions = (
        reduce(DataFrame.union, pass_results)
        .groupBy(*_SEARCH_KEYS)
        .agg(*exprs("min(wins) AS wins"))
    )
    team_solutions = attach(subproblems, solutions, _SEARCH_KEYS).where(
        "wins IS NULL OR size(wins) > 0"
    )
    return team_solutions.selectExpr(*SEASON_TEAM_KEYS, "inline_outer(wins)")


def _run_search_pass(
    branches: DataFrame,
    contested_sides: DataFrame,
    branches_per_replica: int,
    dead_ends: int,
) -> DataFrame:
    """Search each branch and return the ``wins`` of a solution if found, otherwise its ``unfinished`` branches.

    A component is replicated once per ``branches_per_replica`` branches, capped at the number of task slots.
    """
    replica_count_expr = f"least(ceil(count(*) / {branches_per_replica}), {get_task_slots(branches.sparkSession)}) AS searchers"
    salted_branches = attach(
        branches,
        branches.groupBy(*_COMPONENT_KEYS).agg(*exprs(replica_count_expr)),
        _COMPONENT_KEYS,
        "inner",
    ).selectExpr(
        *branches.columns,
        "pmod(xxhash64(max_points, member_id, tried), searchers) AS searcher",
    )
    sides = contested_sides.selectExpr(
        *_COMPONENT_KEYS,
        "array(team_id, opponent_team_id, match_id, total_points) AS side",
    )
    replicated_sides = attach(
        sides,
        salted_branches.select(*_COMPONENT_KEYS, "searcher").distinct(),
        _COMPONENT_KEYS,
        "inner",
    )
    search_input = salted_branches.unionByName(
        replicated_sides, allowMissingColumns=True
    )
    schema = from_arrow_schema(_SEARCH_RESULT_SCHEMA).toDDL()
    return map_groups(
        search_input,
        [*_COMPONENT_KEYS, "searcher"],
        partial(_search, dead_ends),
        schema,
    )


def _search(dead_ends: int, batch: pa.RecordBatch) -> Batches:
    for group in iter_groups(batch, [*_COMPONENT_KEYS, "searcher"]):
        solver = ComponentSolver(sorted(group["side"].drop_null().to_pylist()))
        branches = group.filter(group["side"].is_null()).to_pylist()
        for branch in branches:
            search_args = (
                branch[name] for name in ("member_id", "max_points", "tried", "fixed")
            )
            branch["wins"], branch["unfinished"] = solver.search(
                *search_args, dead_ends
            )
        yield pa.RecordBatch.from_pylist(branches, _SEARCH_RESULT_SCHEMA)


class ComponentSolver:
    """Backtracking solver for one component. Matches start as draws, and each search restores them when it ends."""

    def __init__(self, sides: list[list[int]]):
        self._points: dict[int, int] = {}
        self._drawn: dict[int, dict[int, list[int]]] = defaultdict(
            lambda: defaultdict(list)
        )
        self._wins: list[tuple[int, int]] = []
        self._room: dict[int, int] = {}
        self._ruled_out: Counter[tuple[int, int]] = Counter()
        for rival, opponent, match_id, points in sides:
            self._points[rival] = self._points.get(rival, points) + 1
            self._drawn[rival][opponent].append(match_id)

    def search(
        self,
        member_id: int | None,
        max_points: int,
        tried: list[int],
        fixed_depth: int,
        dead_ends: int,
    ) -> _SearchResult:
        """Search depth-first for draws to turn into defeats so that no rival of ``member_id`` exceeds ``max_points``.

        Resumes after the defeats already ``tried`` and never backtracks over the first ``fixed_depth`` choices.
        Returns the wins found, if any. After ``dead_ends`` dead ends, stops and returns the unexplored branches.
        """
        self._room = {
            rival: max_points - points + len(self._drawn[rival].get(member_id, ()))
            for rival, points in self._points.items()
            if rival != member_id
        }
        stack = [self._further_defeats(False) for _ in tried]
        for defeats, count in zip(stack, tried, strict=True):
            for _ in range(count):
                next(defeats)
        result = self._descend(stack, list(tried), fixed_depth, dead_ends)
        for defeats in reversed(stack):
            defeats.close()
        return result

    def _descend(
        self,
        stack: list[Generator[bool]],
        tried: list[int],
        fixed_depth: int,
        dead_ends: int,
    ) -> _SearchResult:
        has_backtracked = is_resuming = bool(tried)
        while min(self._room.values(), default=0) < 0:
            if not is_resuming:
                # The first descent nearly always succeeds, so defer the expensive flow bound until a dead end.
                stack.append(self._further_defeats(has_backtracked))
                tried.append(0)
            while not next(stack[-1], False):
                has_backtracked, dead_ends = True, dead_ends - 1
                del stack[-1], tried[-1]
                if len(stack) == fixed_depth or not dead_ends:
                    # The choices nearest the root have the largest subtrees, so each becomes a branch.
                    split_depths = [
                        *range(fixed_depth, len(tried))[:_BRANCHING_FACTOR],
                        len(tried),
                    ]
                    return None, [
                        (tried[:stop], start) for start, stop in pairwise(split_depths)
                    ]
            tried[-1] += 1
            is_resuming = False
        return list(self._wins), []

    def _shortfall_can_flow(self) -> bool:
        """Check whether every excess point can be routed along drawn matches to a rival with two points of slack."""
        slack = {
            rival: headroom if headroom < 0 else headroom // 2
            for rival, headroom in self._room.items()
        }
        capacity = defaultdict(Counter)
        for loser in slack:
            for winner in self._possible_winners(loser):
                capacity[loser][winner] = len(self._drawn[loser][winner])
        while sources := [rival for rival in slack if slack[rival] < 0]:
            parents, queue = dict.fromkeys(sources), deque(sources)
            while queue and slack[queue[0]] <= 0:
                loser = queue.popleft()
                unvisited = [
                    winner
                    for winner, residual in capacity[loser].items()
                    if residual and winner not in parents
                ]
                parents.update(dict.fromkeys(unvisited, loser))
                queue.extend(unvisited)
            if not queue:
                return False
            rival = queue[0]
            slack[rival] -= 1
            while (loser := parents[rival]) is not None:
                capacity[loser][rival] -= 1
                capacity[rival][loser] += 1
                rival = loser
            slack[rival] += 1
        return True

    def _further_defeats(self, use_flow_bound: bool) -> Generator[bool]:
        """Apply each possible defeat of the most constrained rival in turn, undoing it when resumed or closed."""
        # Turning a draw into a defeat takes one point from the loser and gives the winner two more.
        if (
            sum(
                headroom if headroom < 0 else headroom // 2
                for headroom in self._room.values()
            )
            < 0
        ):
            return
        loser = min(
            (rival for rival, headroom in self._room.items() if headroom < 0),
            key=self._best_room,
        )
        if self._best_room(loser) < 0 or (
            use_flow_bound and not self._shortfall_can_flow()
        ):
            return
        failed_pairs = []
        try:
            for winner in sorted(
                self._possible_winners(loser), key=self._room.get, reverse=True
            ):
                with self._defeat(loser, winner):
                    yield True
                failed_pairs.append((loser, winner))
                self._ruled_out[loser, winner] += 1
        finally:
            self._ruled_out.subtract(failed_pairs)

    @contextmanager
    def _defeat(self, loser: int, winner: int) -> Generator[None]:
        match_id = self._drawn[loser][winner].pop()
        self._drawn[winner][loser].pop()
        self._wins.append((match_id, winner))
        self._room[loser] += 1
        self._room[winner] -= 2
        try:
            yield
        finally:
            self._room[loser] -= 1
            self._room[winner] += 2
            self._wins.pop()
            self._drawn[winner][loser].append(match_id)
            self._drawn[loser][winner].append(match_id)

    def _possible_winners(self, loser: int) -> list[int]:
        rivals = (
            opponent
            for opponent, match_ids in self._drawn[loser].items()
            if match_ids and opponent in self._room
        )
        return [rival for rival in rivals if not self._ruled_out[loser, rival]]

    def _best_room(self, rival: int) -> int:
        return self._room[rival] + sum(
            len(self._drawn[rival][opponent])
            for opponent in self._possible_winners(rival)
        )
