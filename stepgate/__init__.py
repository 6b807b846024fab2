"""Config-driven table transformations and data quality checks for Apache Spark."""

from stepgate.functions.registry import Registry, register
from stepgate.operators.conform import SchemaMismatch
from stepgate.operators.rules import (
    Action,
    Rule,
    RuleCounts,
    RuleViolation,
    drop,
    fail,
    warn,
)
from stepgate.operators.targets import store
from stepgate.plans.config import (
    CONFIG_COLUMNS,
    ConfigError,
    Job,
    Source,
    Step,
    TargetType,
    config_frame,
    load_job,
    publish_configs,
)
from stepgate.plans.fleet import run_all
from stepgate.plans.runner import JobFailed, JobRun, run_job, run_pipeline
from stepgate.sources.origins import SourceRebuilt
from stepgate.sources.storage import scratch_scope
from stepgate.sources.warehouse import Warehouse

__all__ = [
    "CONFIG_COLUMNS",
    "Action",
    "ConfigError",
    "Job",
    "JobFailed",
    "JobRun",
    "Registry",
    "Rule",
    "RuleCounts",
    "RuleViolation",
    "SchemaMismatch",
    "Source",
    "SourceRebuilt",
    "Step",
    "TargetType",
    "Warehouse",
    "config_frame",
    "drop",
    "fail",
    "load_job",
    "publish_configs",
    "register",
    "run_all",
    "run_job",
    "run_pipeline",
    "scratch_scope",
    "store",
    "warn",
]
