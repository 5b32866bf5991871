"""Sequential model of roster upserts: apply requests one at a time in seq order."""

from __future__ import annotations

import pandas as pd

from . import brute


def _blank(v):
    return v is None or v.strip() == "" or all(c.isspace() for c in v)


def replay(players: pd.DataFrame, changes: pd.DataFrame, accounts: pd.DataFrame):
    rows = {int(r.player_id): dict(puuid=r.puuid, game_name=r.game_name, tag_line=r.tag_line,
                                   created_at=r.created_at, updated_at=r.updated_at)
            for r in players.itertuples(index=False)}
    next_id = max(rows) + 1 if rows else 1
    actions = {}
    for q in changes.sort_values("seq").itertuples(index=False):
        name, tag = brute._none(q.game_name), brute._none(q.tag_line)
        if _blank(name) or _blank(tag):
            actions[int(q.seq)] = ("invalid", None)
            continue
        puuid = brute.resolve(name, tag, accounts)
        if puuid is None:
            actions[int(q.seq)] = ("unresolved", None)
            continue
        key = (brute.name_key(name), brute.name_key(tag))
        a = [i for i, r in rows.items() if r["puuid"] == puuid]
        b = [i for i, r in rows.items() if r["game_name"] is not None and r["tag_line"] is not None
             and (brute.name_key(r["game_name"]), brute.name_key(r["tag_line"])) == key]
        new = dict(puuid=puuid, game_name=name, tag_line=tag, updated_at=q.requested_at)
        if len(a) > 1 or len(b) > 1 or (a and b and a[0] != b[0]):
            actions[int(q.seq)] = ("conflict", None)
        elif not a and not b:
            rows[next_id] = dict(new, created_at=q.requested_at)
            actions[int(q.seq)] = ("insert", next_id)
            next_id += 1
        elif a:
            rows[a[0]].update(new)
            actions[int(q.seq)] = ("overwrite", a[0])
        else:
            rows[b[0]].update(new)
            actions[int(q.seq)] = ("rekey", b[0])
    roster = pd.DataFrame([dict(player_id=i, **r) for i, r in rows.items()])
    return roster, actions
