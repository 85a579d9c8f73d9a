"""The live cart state machine, one user at a time, in plain Python.

This is the literal, sequential definition of the live cart job: cart events
add to the cart and arm timers, purchases empty it, and a due timer alerts on
a non-empty, unpurchased cart and clears it. The Spark jobs compute the same
results with column expressions (:mod:`retentia.operators.live`), which the
tests compare with this module.

Times are integers (microseconds). Rows must come in processing order.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

EVERY = "every"
LATEST = "latest"


@dataclass
class CartState:
    items: int = 0
    value: float = 0.0
    cart_events: int = 0
    armed: bool = False
    purchased: bool = False
    # Timers as a heap of (due, seq); ``latest`` keeps only the newest.
    timers: list = field(default_factory=list)
    last_cart_due: int | None = None

    def clear(self) -> None:
        self.items, self.value, self.cart_events = 0, 0.0, 0
        self.armed = self.purchased = False


@dataclass(frozen=True)
class Event:
    time: int
    kind: str  # "C" cart activity, "P" purchase, "O" anything else
    qty: int = 0
    value: float = 0.0
    ref: object = None  # passed through to the output


def _fire(state: CartState, due: int, mode: str) -> tuple | None:
    if mode == EVERY:
        if state.armed and not state.purchased and state.items != 0:
            out = ("alert", due, state.items, state.value, state.cart_events)
            state.clear()
            return out
        return None
    # latest: fires only for the newest cart event's timer; always clears.
    out = ("alert", due, state.items, state.value, state.cart_events) if state.items != 0 else None
    state.clear()
    return out


def fire_due(state: CartState, before: int | None, mode: str, inclusive: bool = False) -> Iterator[tuple]:
    """Fire timers due strictly before ``before`` (all of them when None)."""
    while state.timers:
        due, _ = state.timers[0]
        if before is not None and (due > before or (due == before and not inclusive)):
            break
        heapq.heappop(state.timers)
        if mode == LATEST and due != state.last_cart_due:
            continue
        out = _fire(state, due, mode)
        if out is not None:
            yield out


def apply_event(state: CartState, ev: Event, window: int, mode: str, seq: int) -> tuple:
    """Apply one event; returns ("event", ref, items, value, cart_events) after it."""
    if ev.kind == "C":
        state.items += ev.qty
        state.value += ev.value
        state.cart_events += 1
        state.armed = True
        state.purchased = False
        due = ev.time + window
        state.last_cart_due = due
        heapq.heappush(state.timers, (due, seq))
    elif ev.kind == "P":
        state.purchased = True
        state.items, state.value, state.cart_events = 0, 0.0, 0
        state.armed = False
        if mode == LATEST:
            state.last_cart_due = None
    return ("event", ev.ref, state.items, state.value, state.cart_events)


def run(events: Iterable[Event], window: int, mode: str = EVERY, close: bool = True) -> list[tuple]:
    """Run one user's events in order; timers due at an event's time fire after it."""
    state = CartState()
    out: list[tuple] = []
    for seq, ev in enumerate(events):
        out.extend(fire_due(state, ev.time, mode))
        out.append(apply_event(state, ev, window, mode, seq))
    if close:
        out.extend(fire_due(state, None, mode))
    return out
