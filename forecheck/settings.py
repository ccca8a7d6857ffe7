"""Frozen settings for the verification and modelling jobs."""

from __future__ import annotations

from dataclasses import dataclass, field

# The ten weather measurements that both feeds carry, in feed order.
WEATHER_COLUMNS = (
    "rel_humidity",
    "wind_speed",
    "speed_gust",
    "cloud_cover",
    "cloud_cover_type",
    "visibility",
    "sunshine_min_total",
    "sunshine_pct_possible",
    "precip_probability",
    "water_equivalent",
)

MEASUREMENT_COLUMNS = ("temp",) + WEATHER_COLUMNS

# The eight forecast weather values summarised per day, in output order.
DAILY_WEATHER_COLUMNS = (
    "sunshine_pct_possible",
    "rel_humidity",
    "cloud_cover",
    "visibility",
    "water_equivalent",
    "wind_speed",
    "speed_gust",
    "precip_probability",
)


@dataclass(frozen=True)
class VerificationSettings:
    """How forecasts are selected, aligned and matched with observations.

    years / horizons: which raw valid years and forecast horizons to keep.
    release_hour: the hour of the release clock whose forecasts are used
        (None = every hour, each with its own latest release).
    time_adjust: move both feeds from the feed clock to the station clock.
    dst_offset_hours / std_offset_hours: hours to subtract from a forecast's
        valid time when its raw date is / is not inside a DST period.
    obs_offset_hours: hours to subtract from every observation time.
    subset: apply the year filter again after the shift.
    max_lag: number of row differences computed by the change operators.
    stations: restrict the work to these station codes (None = all).
    """

    years: tuple[int, ...] = (2018, 2019)
    horizons: tuple[int, ...] = (0, 1)
    release_hour: int | None = 7
    time_adjust: bool = True
    dst_offset_hours: int = 5
    std_offset_hours: int = 6
    obs_offset_hours: int = 6
    subset: bool = True
    max_lag: int = 9
    stations: tuple[str, ...] | None = None


@dataclass(frozen=True)
class FeatureSpec:
    """Which terms enter the model designs.

    The defaults give the 14 terms of the numeric tree design: the daily
    forecast range, the hour class, six hourly weather terms, the absolute
    forecast changes over 1..4 rows and the daily means of the changes over
    1..2 rows.
    """

    hour_class: bool = True
    hourly_weather: bool = True
    daily_weather: bool = False
    sunshine: bool = True
    n_changes: int = 4
    n_change_means: int = 2
    n_change_lags: int = 0
    interactions: bool = False
    hourly_weather_terms: tuple[str, ...] = field(
        default=(
            "rel_humidity",
            "cloud_cover",
            "visibility",
            "water_equivalent",
            "precip_probability",
        )
    )

    def weather_terms(self) -> list[str]:
        terms: list[str] = []
        if self.hourly_weather:
            terms += [f"{c}_fcst_hrly" for c in self.hourly_weather_terms]
            if self.sunshine:
                terms.append("sunshine_pct_possible_fcst_hrly")
        if self.daily_weather:
            terms += [f"{c}_fcst_daily" for c in self.hourly_weather_terms]
            if self.sunshine:
                terms.append("sunshine_pct_possible_fcst_daily")
        return terms

    def change_terms(self) -> list[str]:
        terms = [f"abs_f_dif{k}" for k in range(1, self.n_changes + 1)]
        terms += [f"abs_f_dif{k}_avg" for k in range(1, self.n_change_means + 1)]
        return terms

    def lag_terms(self) -> list[str]:
        return [f"absf_dif1_lag{i}" for i in range(1, self.n_change_lags + 1)]

    def tree_terms(self) -> list[str]:
        """Numeric design: hour class as a number, cloud cover as a number."""
        terms = ["daily_f_range"]
        if self.hour_class:
            terms.append("class_hr")
        weather = self.weather_terms()
        # cloud cover sits right after humidity in the numeric design
        return terms + weather + self.change_terms() + self.lag_terms()

    def onehot_numeric_terms(self) -> list[str]:
        """Numeric terms of the indicator design: cloud cover enters as its type."""
        return [t for t in self.tree_terms() if t not in ("class_hr",) and not t.startswith("cloud_cover_fcst")]


DEFAULT_VERIFICATION = VerificationSettings()
DEFAULT_FEATURES = FeatureSpec()

# Levels of the hour class: 0 outside DST and at midnight, the hour itself for
# the morning (6-9) and evening (17-19) hours, 1 otherwise.
HOUR_CLASS_LEVELS = (0, 1, 6, 7, 8, 9, 17, 18, 19)

# Cloud type labels of the feeds, sorted; the first is the dropped base level.
CLOUD_TYPE_LEVELS = ("BKN", "CLR", "OVC", "SCT")
