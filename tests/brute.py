"""Brute-force, row-at-a-time models of the document and summary rules.

Plain Python over pandas frames, independent of the Spark code: tests run
both on the same small tables and compare the results row for row.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

import pandas as pd

INT32 = (-2**31, 2**31 - 1)
INT64 = (-2**63, 2**63 - 1)
MISSING = object()

LANES = {"TOP": "上路", "JUNGLE": "打野", "MIDDLE": "中路", "BOTTOM": "下路", "UTILITY": "輔助", "": "無路線"}
QUEUES = {400: "Normal Draft Pick（一般選角）", 420: "單雙積分 Solo/Duo Ranked",
          430: "Normal Blind Pick（一般盲選）", 440: "彈性積分 Flex Ranked", 450: "大亂鬥 ARAM",
          480: "一般(超速衝點)", 750: "Clash 盃"}


# Years 1 to 9999 in milliseconds.
START_RANGE = (-62135596800000, 253402300799999)


class Dup(ValueError):
    pass


def _hook(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise Dup("duplicate key")
    return dict(pairs)


def parse(payload):
    if payload is None:
        return MISSING
    try:
        return json.loads(payload, object_pairs_hook=_hook)
    except ValueError:
        return MISSING


def get(d, key):
    if not isinstance(d, dict):
        return MISSING
    return d.get(key, MISSING)


def as_int(v, bounds=INT32):
    if isinstance(v, bool) or not isinstance(v, int):
        return None
    return v if bounds[0] <= v <= bounds[1] else None


def as_str(v):
    return v if isinstance(v, str) else None


def state(v, typ):
    if v is MISSING:
        return "invalid"
    if v is None:
        return "null"
    if typ is str and isinstance(v, str):
        return "string"
    return "invalid"


def chosen_docs(docs: pd.DataFrame) -> dict:
    d = docs[docs["payload"].notna()].sort_values("fetched_at")
    out = {}
    for r in d.itertuples(index=False):
        out[r.match_id] = r.payload
    return out


def participant(e, slot):
    pu = get(e, "puuid")
    champ, pos = get(e, "championName"), get(e, "teamPosition")
    row = dict(
        slot=slot, puuid=as_str(pu),
        puuid_state="string" if isinstance(pu, str) else ("null" if pu is None else "invalid"),
        champion=as_str(champ), team_position=as_str(pos),
        champion_state=state(champ, str), position_state=state(pos, str),
        kills=as_int(get(e, "kills")), deaths=as_int(get(e, "deaths")), assists=as_int(get(e, "assists")),
        win=get(e, "win") if isinstance(get(e, "win"), bool) else None,
        lane_cs=as_int(get(e, "totalMinionsKilled")), jungle_cs=as_int(get(e, "neutralMinionsKilled")),
        gold=as_int(get(e, "goldEarned")),
    )
    row["fields_ok"] = (all(row[k] is not None for k in ("kills", "deaths", "assists", "win", "lane_cs",
                                                          "jungle_cs", "gold"))
                        and row["champion_state"] != "invalid" and row["position_state"] != "invalid")
    return row


def parsed_match(payload):
    j = parse(payload)
    if j is MISSING:
        return None
    info = get(j, "info")
    parts = get(info, "participants")
    return dict(
        game_start_ms=as_int(get(info, "gameStartTimestamp"), INT64),
        queue_id=as_int(get(info, "queueId")),
        parts=[participant(e, i + 1) for i, e in enumerate(parts)] if isinstance(parts, list) else None,
    )


def extract_match_fields(docs: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for mid, payload in chosen_docs(docs).items():
        m = parsed_match(payload)
        if m is None or m["parts"] is None:
            continue
        for p in m["parts"]:
            ok = p["fields_ok"] and m["game_start_ms"] is not None and m["queue_id"] is not None
            rows.append(dict(match_id=mid, slot=p["slot"], game_start_ms=m["game_start_ms"],
                             queue_id=m["queue_id"], puuid=p["puuid"], puuid_state=p["puuid_state"],
                             champion=p["champion"], kills=p["kills"], deaths=p["deaths"],
                             assists=p["assists"], win=p["win"], team_position=p["team_position"],
                             lane_cs=p["lane_cs"], jungle_cs=p["jungle_cs"], gold=p["gold"], ok=ok))
    return pd.DataFrame(rows)


def lane(pos):
    code = "未知" if pos is None else pos
    return LANES.get(code, "未知路線:" + code)


def queue(q):
    return QUEUES.get(q, f"未知模式 (QueueId={q})")


def game_date(ms):
    t = datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(milliseconds=ms) + timedelta(hours=8)
    return t.strftime("%Y/%m/%d %H:%M:%S")


def classify(puuid, mid, chosen: dict):
    """(failure_reason, summary dict or None) for one listed (puuid, match)."""
    if mid not in chosen:
        return "fetch_failed", None
    m = parsed_match(chosen[mid])
    if m is None or m["parts"] is None:
        return "malformed", None
    stop = None
    for p in m["parts"]:
        if p["puuid_state"] == "invalid" or (p["puuid_state"] == "string" and p["puuid"] == puuid):
            stop = p
            break
    if stop is None:
        return "participant_absent", None
    if stop["puuid_state"] != "string" or not stop["fields_ok"]:
        return "malformed", None
    if m["game_start_ms"] is None or m["queue_id"] is None or not START_RANGE[0] <= m["game_start_ms"] <= START_RANGE[1]:
        return "malformed", None
    if stop["lane_cs"] + stop["jungle_cs"] > INT32[1]:
        return "malformed", None
    s = dict(champion=stop["champion"] if stop["champion"] is not None else "", kills=stop["kills"],
             deaths=stop["deaths"], assists=stop["assists"], win=stop["win"],
             lane_name=lane(stop["team_position"]), game_date=game_date(m["game_start_ms"]),
             game_mode=queue(m["queue_id"]), lane_cs=stop["lane_cs"], jungle_cs=stop["jungle_cs"],
             total_cs=stop["lane_cs"] + stop["jungle_cs"], gold=stop["gold"])
    return None, s


def name_key(x):
    return None if x is None else x.rstrip(" ").lower()


def resolve(name, tag, accounts: pd.DataFrame):
    if name is None or tag is None:
        return None
    best = None
    for a in accounts.itertuples(index=False):
        if a.game_name is None or a.tag_line is None:
            continue
        if name_key(a.game_name) == name_key(name) and name_key(a.tag_line) == name_key(tag):
            k = (a.observed_at, _neg(a.puuid))
            if best is None or k > best[0]:
                best = (k, a.puuid)
    return None if best is None else best[1]


class _neg:
    def __init__(self, s):
        self.s = s

    def __lt__(self, o):
        return self.s > o.s

    def __gt__(self, o):
        return self.s < o.s

    def __eq__(self, o):
        return self.s == o.s


def recent_ids(puuid, index: pd.DataFrame, n: int):
    sub = index[index["puuid"] == puuid]
    best = sub.groupby("match_id")["game_start_ms"].max().reset_index()
    best = best.sort_values(["game_start_ms", "match_id"], ascending=[False, False])
    return list(best["match_id"])[:n]


def team_summaries(players, accounts, index, docs, n=10):
    chosen = chosen_docs(docs)
    rows, failures, unresolved = [], [], 0
    for p in players.itertuples(index=False):
        puuid = resolve(_none(p.game_name), _none(p.tag_line), accounts)
        if puuid is None:
            unresolved += 1
            continue
        for rank, mid in enumerate(recent_ids(puuid, index, n), start=1):
            reason, s = classify(puuid, mid, chosen)
            if reason:
                failures.append(dict(request_id=p.player_id, match_id=mid, failure_reason=reason))
            else:
                rows.append(dict(request_id=p.player_id, match_id=mid, recency_rank=rank,
                                 game_name=p.game_name, tag_line=p.tag_line, **s))
    return pd.DataFrame(rows), pd.DataFrame(failures), unresolved


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) else v


def normalize(docs: pd.DataFrame, players: pd.DataFrame):
    """(matches, facts) by the warehouse rules, one document and player at a time."""
    matches, facts = [], []
    roster = [(int(p.player_id), p.puuid) for p in players.itertuples(index=False) if _none(p.puuid) is not None]
    for mid, payload in chosen_docs(docs).items():
        j = parse(payload)
        if j is MISSING:
            continue
        info = get(j, "info")
        ms, q = as_int(get(info, "gameStartTimestamp"), INT64), as_int(get(info, "queueId"))
        if ms is None or q is None:
            continue
        when = datetime(1970, 1, 1) + timedelta(milliseconds=ms)
        matches.append(dict(match_id=mid, queue_id=q, game_date=when,
                            game_duration=as_int(get(info, "gameDuration"))))
        parts = get(info, "participants")
        if not isinstance(parts, list):
            continue
        elems = [(participant(e, i + 1), e) for i, e in enumerate(parts)]
        for pid, puuid in roster:
            hit = next(((p, e) for p, e in elems if p["puuid_state"] == "string" and p["puuid"] == puuid), None)
            if hit is None or not hit[0]["fields_ok"]:
                continue
            p, e = hit
            facts.append(dict(match_id=mid, player_id=pid, champion_id=as_int(get(e, "championId")),
                              kills=p["kills"], deaths=p["deaths"], assists=p["assists"], win=p["win"],
                              team_position=p["team_position"], lane_cs=p["lane_cs"], jungle_cs=p["jungle_cs"],
                              gold=p["gold"], game_date=when))
    return pd.DataFrame(matches), pd.DataFrame(facts)
