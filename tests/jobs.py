"""Name -> job lookup for the tests (every public job of the plan modules)."""

from __future__ import annotations

import importlib

PLAN_MODULES = ["trade_jobs", "episode_jobs", "replay_jobs", "history_jobs", "score_jobs", "model_jobs", "stream_jobs",
                "recipe_jobs", "search_jobs", "audit_jobs", "event_jobs", "backtest_jobs"]


def all_jobs() -> dict:
    jobs = {}
    for m in PLAN_MODULES:
        mod = importlib.import_module(f"surgeline.plans.{m}")
        for name, fn in vars(mod).items():
            if callable(fn) and getattr(fn, "__module__", "") == mod.__name__ and not name.startswith("_"):
                jobs[name] = fn
    return jobs
