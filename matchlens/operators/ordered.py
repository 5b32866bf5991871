"""Per-player ordered scans that stay split when one player holds most of the rows.

Runs (streaks) and sessions need each player's facts in time order. Instead
of sorting a player's whole history in one task, the facts are range
partitioned on (player, time): a player with a third of all facts spans many
partitions. Each sorted partition is summarised by a pandas function into a
few rows per player segment, and the segments of a player are stitched in
partition order. They are bounded by the number of partitions, not by the
number of facts.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Summaries run in Python workers; ship this module by value so executors
# need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDER = ["player_id", "game_date", "match_id"]


def _ranged(facts: DataFrame, cols: list[str]) -> DataFrame:
    n = facts.sparkSession.sparkContext.defaultParallelism
    n = max(n, int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Finding the ranges reads the facts once more, so they are stored first instead of being made twice.
    return (facts.select(*cols).checkpoint().repartitionByRange(n, *ORDER).sortWithinPartitions(*ORDER)
            .withColumn("part", F.spark_partition_id()))


# ---- streaks ----------------------------------------------------------------

_STREAK_SEG = ("player_id long, part int, games long, first_win boolean, first_len long, "
               "last_win boolean, last_len long, max_win long, max_loss long, one_run boolean")


def _streak_segments(batches):
    cur = None
    out = []

    def close(c):
        out.append(dict(player_id=c["pid"], part=c["part"], games=c["games"], first_win=c["first_win"],
                        first_len=c["first_len"] if c["first_len"] is not None else c["run_len"],
                        last_win=c["run_win"], last_len=c["run_len"], max_win=c["max_win"],
                        max_loss=c["max_loss"], one_run=c["first_len"] is None))

    for pdf in batches:
        for pid, win, part in zip(pdf["player_id"], pdf["win"], pdf["part"]):
            win = bool(win)
            if cur is None or cur["pid"] != pid:
                if cur is not None:
                    close(cur)
                cur = dict(pid=int(pid), part=int(part), games=0, first_win=win, first_len=None,
                           run_win=win, run_len=0, max_win=0, max_loss=0)
            if win != cur["run_win"]:
                if cur["first_len"] is None:
                    cur["first_len"] = cur["run_len"]
                cur["run_win"], cur["run_len"] = win, 0
            cur["run_len"] += 1
            cur["games"] += 1
            key = "max_win" if win else "max_loss"
            cur[key] = max(cur[key], cur["run_len"])
        if len(out) >= 10000:
            yield pd.DataFrame(out)
            out = []
    if cur is not None:
        close(cur)
    if out:
        yield pd.DataFrame(out)


def _joined_runs(segments):
    """(win, len, longest_win, longest_loss) over a player's segments in order: the last run, and the longest that begin a segment."""
    start = F.struct(F.lit(None).cast("boolean").alias("win"), *[F.lit(0).cast("long").alias(c) for c in ("len", "longest_win", "longest_loss")])

    def join(run, seg):
        joined = seg["first_len"] + F.when(run["win"] == seg["first_win"], run["len"]).otherwise(0)
        return F.struct(seg["last_win"].alias("win"), F.when(seg["one_run"], joined).otherwise(seg["last_len"]).alias("len"),
                        F.greatest(run["longest_win"], F.when(seg["first_win"], joined)).alias("longest_win"),
                        F.greatest(run["longest_loss"], F.when(~seg["first_win"], joined)).alias("longest_loss"))

    return F.aggregate(F.array_sort(segments), start, join)


def win_streaks(facts: DataFrame) -> DataFrame:
    """Longest winning and losing runs per player and the run they are on now."""
    segs = _ranged(facts, ["player_id", "game_date", "match_id", "win"]).mapInPandas(
        _streak_segments, _STREAK_SEG)
    segment = F.struct("part", "first_win", "first_len", "last_win", "last_len", "one_run")
    joined = segs.groupBy("player_id").agg(F.sum("games").alias("games"), F.max("max_win").alias("max_win"), F.max("max_loss").alias("max_loss"),
                                           _joined_runs(F.collect_list(segment)).alias("runs"))
    return joined.select("player_id", "games", F.greatest("max_win", "runs.longest_win").cast("int").alias("longest_win"),
                         F.greatest("max_loss", "runs.longest_loss").cast("int").alias("longest_loss"),
                         F.when(F.col("runs.win"), F.col("runs.len")).otherwise(-F.col("runs.len")).cast("int").alias("current"))


# ---- sessions ---------------------------------------------------------------

_SESSION_SEG = ("player_id long, part int, session_start timestamp_ntz, session_end timestamp_ntz, "
                "games long, wins long, boundary boolean")


def _session_segments(gap_us: int):
    gap = pd.Timedelta(microseconds=gap_us)

    def run(batches):
        cur_pid, seg_sessions, part = None, [], None
        out = []

        def close(pid, sessions, part):
            last = len(sessions) - 1
            for i, s in enumerate(sessions):
                out.append(dict(player_id=pid, part=part, session_start=s[0], session_end=s[1],
                                games=s[2], wins=s[3], boundary=(i == 0 or i == last)))

        for pdf in batches:
            for pid, t, win, p in zip(pdf["player_id"], pdf["game_date"], pdf["win"], pdf["part"]):
                if pid != cur_pid:
                    if cur_pid is not None:
                        close(int(cur_pid), seg_sessions, part)
                    cur_pid, seg_sessions, part = pid, [], int(p)
                if seg_sessions and t - seg_sessions[-1][1] <= gap:
                    s = seg_sessions[-1]
                    seg_sessions[-1] = (s[0], t, s[2] + 1, s[3] + int(bool(win)))
                else:
                    seg_sessions.append((t, t, 1, int(bool(win))))
            if len(out) >= 10000:
                yield pd.DataFrame(out)
                out = []
        if cur_pid is not None:
            close(int(cur_pid), seg_sessions, part)
        if out:
            yield pd.DataFrame(out)

    return run


def _stitch_sessions(gap_us: int):
    gap = pd.Timedelta(microseconds=gap_us)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["part", "session_start"])
        merged = []
        for s in pdf.itertuples(index=False):
            if merged and s.session_start - merged[-1][1] <= gap:
                m = merged[-1]
                merged[-1] = (m[0], s.session_end, m[2] + s.games, m[3] + s.wins)
            else:
                merged.append((s.session_start, s.session_end, int(s.games), int(s.wins)))
        pid = int(pdf["player_id"].iloc[0])
        return pd.DataFrame([dict(player_id=pid, session_start=a, session_end=b, games=g, wins=w)
                             for a, b, g, w in merged])

    return run


def play_sessions(facts: DataFrame, gap_seconds: int = 7200) -> DataFrame:
    """Sessions per player: a new one starts when a game begins more than gap after the last."""
    gap_us = gap_seconds * 1_000_000
    segs = _ranged(facts, ["player_id", "game_date", "match_id", "win"]).mapInPandas(
        _session_segments(gap_us), _SESSION_SEG).persist()
    inner = segs.where(~F.col("boundary")).select("player_id", "session_start", "session_end", "games", "wins")
    edges = segs.where(F.col("boundary")).groupBy("player_id").applyInPandas(
        _stitch_sessions(gap_us),
        "player_id long, session_start timestamp_ntz, session_end timestamp_ntz, games long, wins long")
    return inner.unionByName(edges)


# ---- name periods -----------------------------------------------------------

_PERIOD_ROWS = ("puuid string, part int, observed_at timestamp_ntz, nk string, tk string, game_name string, "
                "tag_line string, state string, first_nk string, first_tk string, last_nk string, last_tk string")


def _period_rows(batches):
    """Per sorted partition: rows that start a name period ('start'), the first row of
    each puuid segment ('pending', decided later), and one 'segment' row per puuid
    carrying the segment's first and last name key."""
    cur, out = None, []

    def row(pu, part, t, k, n, g, state, first=(None, None), last=(None, None)):
        return dict(puuid=pu, part=part, observed_at=t, nk=k[0], tk=k[1], game_name=n, tag_line=g,
                    state=state, first_nk=first[0], first_tk=first[1], last_nk=last[0], last_tk=last[1])

    def close(c):
        out.append(row(c["puuid"], c["part"], None, (None, None), None, None, "segment", c["first"], c["last"]))

    for pdf in batches:
        for pu, t, nk, tk, n, g, part in zip(pdf["puuid"], pdf["observed_at"], pdf["nk"], pdf["tk"],
                                             pdf["game_name"], pdf["tag_line"], pdf["part"]):
            k = (nk, tk)
            if cur is None or cur["puuid"] != pu:
                if cur is not None:
                    close(cur)
                cur = dict(puuid=pu, part=int(part), first=k, last=k)
                out.append(row(pu, int(part), t, k, n, g, "pending", first=k))
                continue
            if k != cur["last"]:
                out.append(row(pu, int(part), t, k, n, g, "start"))
            cur["last"] = k
        if len(out) >= 10000:
            yield pd.DataFrame(out, columns=_PERIOD_COLS)
            out = []
    if cur is not None:
        close(cur)
    if out:
        yield pd.DataFrame(out, columns=_PERIOD_COLS)


_PERIOD_COLS = ["puuid", "part", "observed_at", "nk", "tk", "game_name", "tag_line", "state",
                "first_nk", "first_tk", "last_nk", "last_tk"]


def _pending_starts(pdf: pd.DataFrame) -> pd.DataFrame:
    """For one puuid: which segments' first rows start a period (key differs from the
    previous segment's last key, or no previous segment)."""
    pdf = pdf.sort_values("part")
    prev, out = None, []
    for s in pdf.itertuples(index=False):
        first = (s.first_nk, s.first_tk)
        out.append(dict(puuid=s.puuid, part=int(s.part), starts=prev is None or first != prev))
        prev = (s.last_nk, s.last_tk)
    return pd.DataFrame(out)


def name_periods(obs: DataFrame) -> DataFrame:
    """obs: puuid, observed_at, nk, tk (name and tag keys), game_name, tag_line; one row per
    (puuid, observed_at, nk, tk). Returns the rows that start a name period."""
    n = obs.sparkSession.sparkContext.defaultParallelism
    n = max(n, int(obs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    order = ["puuid", "observed_at", "nk", "tk"]
    ranged = (obs.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("part", F.spark_partition_id()))
    rows = ranged.mapInPandas(_period_rows, _PERIOD_ROWS).persist()
    decided = rows.where(F.col("state") == "segment").groupBy("puuid").applyInPandas(
        _pending_starts, "puuid string, part int, starts boolean")
    pending = rows.where(F.col("state") == "pending").join(decided, ["puuid", "part"]).where("starts")
    starts = rows.where(F.col("state") == "start")
    cols = ["puuid", "observed_at", "nk", "tk", "game_name", "tag_line"]
    return starts.select(*cols).unionByName(pending.select(*cols))
