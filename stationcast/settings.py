"""Weather element names and settings for data preparation and forecasting."""

from dataclasses import dataclass, field

TEMPERATURES = ("tmax", "tmin", "tavg")
PRECIPITATION = "prcp"
ELEMENTS = (PRECIPITATION, *TEMPERATURES)

LOCATION_COLUMNS = ("latitude", "longitude", "elevation")
STATION_ATTRIBUTES = ("station_name", *LOCATION_COLUMNS)

SPLITS = ("train", "validation", "test")

DAYS_PER_YEAR = 365.25
HORIZON = 30
MIN_HISTORY_DAYS = 365
NUM_SAMPLE_PATHS = 100
BACKTEST_BATCH_SIZE = 64

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

# Lags, in days, used by daily models: the last week, the same weekday in recent weeks, and
# the same time of year in the last three years.
DAILY_LAGS = (
    1,
    2,
    3,
    4,
    5,
    6,
    7,
    8,
    13,
    14,
    15,
    20,
    21,
    22,
    27,
    28,
    29,
    30,
    31,
    56,
    84,
    363,
    364,
    365,
    727,
    728,
    729,
    1091,
    1092,
    1093,
)


@dataclass(frozen=True)
class FillRules:
    """Limits for each gap-filling stage, in days, and the outlier threshold.

    Precipitation is interpolated as `ln(1 + value + precipitation_offset)`. The offset stays in
    the result unless `remove_precipitation_offset` is set.
    """

    interpolation_limit: int = 7
    rolling_radius: int = 7
    spline_limit: int = 10
    carry_limit: int = 60
    fence_width: float = 1.5
    precipitation_offset: float = 0.01
    remove_precipitation_offset: bool = False


@dataclass(frozen=True)
class PreparationRules:
    """Dataset preparation settings and station eligibility criteria.

    `legacy` reproduces datasets built under the older rules: history is counted in rows rather
    than days, stations with duplicate dates are dropped, and temperature outliers are replaced
    with the station's median temperature range rather than the element's own median.
    """

    target: str = "tmax"
    horizon: int = HORIZON
    min_history: int = MIN_HISTORY_DAYS
    legacy: bool = False
    fill: FillRules = field(default_factory=FillRules)

    def __post_init__(self) -> None:
        if self.target not in ELEMENTS:
            raise ValueError(f"target must be one of {ELEMENTS}, not {self.target!r}")
        if self.horizon < 1:
            raise ValueError("horizon must be at least one day")


@dataclass(frozen=True)
class WindowSpec:
    """A model's forecast horizon, context length, lags and static feature flags."""

    horizon: int = HORIZON
    context: int = 2 * HORIZON
    lags: tuple[int, ...] = DAILY_LAGS
    static_categorical: bool = True
    static_real: bool = True

    def __post_init__(self) -> None:
        object.__setattr__(self, "lags", tuple(self.lags))
        if not self.lags or min(self.horizon, self.context, *self.lags) < 1:
            raise ValueError("horizon, context and every lag must be at least one day")

    @classmethod
    def for_horizon(cls, horizon: int) -> "WindowSpec":
        """Return the default spec for a horizon, with a context length of twice the horizon."""
        return cls(horizon=horizon, context=2 * horizon)

    @property
    def past_length(self) -> int:
        """Days of history needed to compute all lags for every day in the context window."""
        return self.context + max(self.lags)
