"""Repair and shared beginnings of conversations in plain Python, one conversation after another."""

from __future__ import annotations

import re
from collections import defaultdict


def _inserted(states):
    """Cheapest ``(cost, audit, lines)`` by state, with turns put in at this place."""
    states = dict(states)
    for _ in range(3):
        for state, (cost, audit, lines) in list(states.items()):
            after, role = (3, "assistant") if state == 2 else (2, "user")
            way = cost + 2, audit + "I", (*lines, role + ":")
            if after not in states or way[:2] < states[after][:2]:
                states[after] = way
    return states


def repaired(turns):
    """``gaps, blank, duplicate, truncated, illegal, cost, audit, lines`` of ``(turn, role, text)`` in order."""
    found, seen = {"blank": 0, "duplicate": 0, "truncated": 0}, set()
    states = {0: (0, "", ())}  # start, after system, after user, after assistant
    for _, role, text in turns:
        letters = re.findall(r"[^\x20\x09-\x0D]", text)
        fault = "duplicate" if (role, text) in seen else None if letters and letters[-1] in ".!?" else "truncated"
        fault = fault if letters else "blank"
        seen.add((role, text))
        if fault:
            found[fault] += 1
        ways = []
        for state, (cost, audit, lines) in _inserted(states).items():
            ways.append((state, (cost + 3, audit + "D", lines)))
            if fault in ("blank", "duplicate"):
                continue
            cost += fault == "truncated"
            after = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}.get(role[:1], {}).get(state)
            if after:
                ways.append((after, (cost, audit + "K", (*lines, f"{role}:{text}"))))
            after, other = (3, "assistant") if state == 2 else (2, "user")
            ways.append((after, (cost + 2, audit + "R", (*lines, f"{other}:{text}"))))
        states = {}
        for state, way in ways:
            if state not in states or way[:2] < states[state][:2]:
                states[state] = way
    ends = _inserted(states)
    cost, audit, lines = min((ends[s] for s in (0, 3) if s in ends), key=lambda way: way[:2])
    numbers = [turn for turn, _, _ in turns if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return gaps, *found.values(), illegal, cost, audit, lines


def shared_beginnings(conversations):
    """One tuple per node of ``{conv_id: ((role, text), ...)}``, with the ids that end there last."""
    members, children = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        saved[node] = own + sum(saved[c] for c in children[node])
        if node:
            children[node[:-1]].append(node)
    return {
        (
            *(min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids)),
            *(len(children[node]), leaves[node], saved[node]),
            ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node)),
        )
        for node, ids in members.items()
    }
