"""Run configuration: the settings an experiment run is trained and evaluated with."""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Mapping

from gaugeflow.operators.series import DEFAULT_PERIODS, SERIES_INPUTS, TARGET

# Defaults for settings a stored run leaves out.
DEFAULT_SEQ_LENGTH = 365
DEFAULT_PREDICT_LAST_N = 1
DEFAULT_EPOCHS = 50
DEFAULT_BATCH_SIZE = 256
DEFAULT_HIDDEN_SIZE = 20
DEFAULT_VALIDATE_EVERY = 3
DEFAULT_FORCINGS = ("maurer", "daymet", "nldas")
# Learning rate by starting epoch.
DEFAULT_LEARNING_RATE = {0: 1e-2, 30: 5e-3, 40: 1e-3}


@dataclasses.dataclass(frozen=True)
class RunConfig:
    """Settings of one run. Periods map a name to inclusive ``(start, end)`` dates."""

    run_id: str = "run"
    seq_length: int = DEFAULT_SEQ_LENGTH
    predict_last_n: int = DEFAULT_PREDICT_LAST_N
    epochs: int = DEFAULT_EPOCHS
    batch_size: int = DEFAULT_BATCH_SIZE
    validate_every: int = DEFAULT_VALIDATE_EVERY
    seed: int = 0
    inputs: tuple[str, ...] = SERIES_INPUTS
    target: str = TARGET
    periods: Mapping[str, tuple[dt.date, dt.date]] = dataclasses.field(default_factory=lambda: dict(DEFAULT_PERIODS))
    learning_rate: Mapping[int, float] = dataclasses.field(default_factory=lambda: dict(DEFAULT_LEARNING_RATE))
    ridge: float = 1e-3

    def __post_init__(self):
        if self.seq_length < 1:
            raise ValueError("seq_length must be >= 1")
        if not 1 <= self.predict_last_n <= self.seq_length:
            raise ValueError("predict_last_n must be between 1 and seq_length")

    def lr_at(self, epoch: int) -> float:
        """Learning rate in force at ``epoch`` (the last change at or before it)."""
        starts = sorted(k for k in self.learning_rate if k <= epoch)
        return self.learning_rate[starts[-1]] if starts else self.learning_rate[min(self.learning_rate)]

    def as_params(self) -> dict[str, str]:
        """Settings as text, the way run tables store them."""
        p = {
            "seq_length": str(self.seq_length),
            "predict_last_n": str(self.predict_last_n),
            "epochs": str(self.epochs),
            "batch_size": str(self.batch_size),
            "validate_every": str(self.validate_every),
            "seed": str(self.seed),
            "inputs": ",".join(self.inputs),
            "target": self.target,
            "ridge": repr(self.ridge),
            "learning_rate": ",".join(f"{k}:{v}" for k, v in sorted(self.learning_rate.items())),
        }
        for name, (start, end) in self.periods.items():
            p[f"{name}_start_date"] = start.strftime("%d/%m/%Y")
            p[f"{name}_end_date"] = end.strftime("%d/%m/%Y")
        return p

    @classmethod
    def from_params(cls, run_id: str, params: Mapping[str, str]) -> RunConfig:
        """Rebuild a configuration stored with ``as_params``."""

        def d(text):
            return dt.datetime.strptime(text.strip(), "%d/%m/%Y").date()

        periods = {}
        for name in ("train", "validation", "test"):
            if f"{name}_start_date" in params:
                periods[name] = (d(params[f"{name}_start_date"]), d(params[f"{name}_end_date"]))
        lr = {}
        for part in params.get("learning_rate", "").split(","):
            if ":" in part:
                k, v = part.split(":")
                lr[int(k)] = float(v)
        return cls(
            run_id=run_id,
            seq_length=int(params.get("seq_length", DEFAULT_SEQ_LENGTH)),
            predict_last_n=int(params.get("predict_last_n", DEFAULT_PREDICT_LAST_N)),
            epochs=int(params.get("epochs", DEFAULT_EPOCHS)),
            batch_size=int(params.get("batch_size", DEFAULT_BATCH_SIZE)),
            validate_every=int(params.get("validate_every", DEFAULT_VALIDATE_EVERY)),
            seed=int(params.get("seed", 0)),
            inputs=tuple(params["inputs"].split(",")) if params.get("inputs") else SERIES_INPUTS,
            target=params.get("target", TARGET),
            periods=periods or dict(DEFAULT_PERIODS),
            learning_rate=lr or dict(DEFAULT_LEARNING_RATE),
            ridge=float(params.get("ridge", 1e-3)),
        )
