"""Determine which steps of a job must run to refresh selected targets."""

from __future__ import annotations

from collections.abc import Collection
from enum import StrEnum

from stepgate.plans.config import ConfigError, Job


class RefreshReason(StrEnum):
    SELECTED = "selected"
    DOWNSTREAM = "downstream"
    VIEW_NEEDED = "view_needed"
    UNTOUCHED = "untouched"


def build_refresh_plan(job: Job, targets: Collection[str]) -> list[RefreshReason]:
    """Return a refresh reason per step of a valid job, marking `targets`, downstream steps and the views they need."""
    step_targets = [step.target.lower() for step in job.steps]
    step_sources = [
        {source.name.lower() for source in step.sources} for step in job.steps
    ]
    selected = {name.lower() for name in targets}
    if unknown := sorted(selected - set(step_targets)):
        raise ConfigError(
            job.pipeline_id, [f"no step makes {name!r}" for name in unknown]
        )

    order = job.run_order()
    plan = [RefreshReason.UNTOUCHED] * len(step_targets)
    changed = set()
    for index in order:
        if step_targets[index] in selected or step_sources[index] & changed:
            plan[index] = (
                RefreshReason.SELECTED
                if step_targets[index] in selected
                else RefreshReason.DOWNSTREAM
            )
            changed.add(step_targets[index])

    required_sources: set[str] = set()
    for index in reversed(order):
        if (
            plan[index] == RefreshReason.UNTOUCHED
            and not job.steps[index].is_stored
            and step_targets[index] in required_sources
        ):
            plan[index] = RefreshReason.VIEW_NEEDED
        if plan[index] != RefreshReason.UNTOUCHED:
            required_sources |= step_sources[index]
    return plan
