"""Registry of monitored metrics and the six feature sets, each with one model per host."""

from __future__ import annotations

from dataclasses import dataclass

# The numeric fields of each metricset, by path and type, in the order the agents declare them.
FIELDS = {
    "cpu": {
        "system.cpu.user.pct": "double",
        "system.cpu.system.pct": "double",
        "system.cpu.iowait.pct": "double",
        "system.cpu.idle.pct": "double",
        "system.cpu.nice.pct": "double",
        "system.cpu.irq.pct": "double",
        "system.cpu.softirq.pct": "double",
        "system.cpu.steal.pct": "double",
        "system.cpu.total.pct": "double",
    },
    "memory": {
        "system.memory.actual.free": "bigint",
        "system.memory.swap.used.pct": "double",
        "system.memory.hugepages.used.pct": "double",
    },
    "load": {
        "system.load.1": "double",
        "system.load.5": "double",
        "system.load.15": "double",
    },
    "socket_summary": {
        "system.socket.summary.tcp.all.listening": "bigint",
        "system.socket.summary.tcp.all.established": "bigint",
        "system.socket.summary.tcp.all.close_wait": "bigint",
        "system.socket.summary.tcp.all.time_wait": "bigint",
        "system.socket.summary.tcp.all.count": "bigint",
        "system.socket.summary.all.count": "bigint",
    },
    "process_summary": {
        "system.process.summary.running": "bigint",
        "system.process.summary.sleeping": "bigint",
        "system.process.summary.stopped": "bigint",
        "system.process.summary.zombie": "bigint",
        "system.process.summary.idle": "bigint",
        "system.process.summary.dead": "bigint",
        "system.process.summary.total": "bigint",
    },
}

# Expected fraction of anomalous training samples per feature set.
CONTAMINATION = {
    "cpu": 0.005,
    "memory": 0.005,
    "load": 0.005,
    "socket_summary": 0.0007,
    "process_summary": 0.0007,
    "ALL": 0.005,
}

METRICSETS = tuple(FIELDS)
ALL = "ALL"
FEATURE_SETS = (*METRICSETS, ALL)

# A host is monitored on any day it sends the heartbeat metricset from the production environment.
HEARTBEAT = "uptime"
PRODUCTION = "PROD"


@dataclass(frozen=True)
class Feature:
    """A monitored metric."""

    path: str
    metricset: str
    sql_type: str

    @property
    def field(self) -> str:
        """The nested field path in a document, quoted for Spark SQL."""
        return ".".join(f"`{level}`" for level in self.path.split("."))

    @property
    def flat_name(self) -> str:
        """The name of the metric's column in a flat table."""
        return self.path.removeprefix("system.").replace(".", "_")


# Model input order: features are sorted by path within a metricset, and ALL concatenates the
# metricsets.
FEATURES = tuple(
    Feature(path, metricset, fields[path])
    for metricset, fields in FIELDS.items()
    for path in sorted(fields)
)
FEATURES_BY_SET = {
    name: tuple(feature for feature in FEATURES if name in (feature.metricset, ALL))
    for name in FEATURE_SETS
}
PATHS_BY_SET = {
    name: tuple(f.path for f in features) for name, features in FEATURES_BY_SET.items()
}
