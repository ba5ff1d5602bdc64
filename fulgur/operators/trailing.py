"""What each strike sees of those before and after it, within one site and time bucket.

Spark brings the rows of a bucket together with those shortly before it; here they are
put in order once, and every frame becomes a range of places in that order. The cost of a
row doesn't depend on how many lie in its frame:

* Sums are the running sum up to a row less the one before its frame. They are whole numbers
  of billionths without a limit, so nothing is lost when two large sums are subtracted, and
  equal values have a spread of exactly 0.
* An extreme is the larger of two over stretches of 1, 2, 4 and so on rows that cover the frame.
"""

from __future__ import annotations

from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

UNIT = 10 ** 9


class Frames:
    """Rows in time order, and for each the places of the first row of a trailing frame and of itself."""

    def __init__(self, times: np.ndarray):
        self.times, self.at = times, np.arange(len(times))
        #: The first row within so many minutes before each row, exactly that long ago not included.
        self.first = {m: np.searchsorted(times, times - m * 60_000_000, side="right") for m in (1, 5, 10, 20, 30)}

    def count(self, minutes: int, which: np.ndarray) -> np.ndarray:
        so_far = np.concatenate([[0], np.cumsum(which)])
        return so_far[1:] - so_far[self.first[minutes]]

    def before(self, which: np.ndarray) -> np.ndarray:
        """The last earlier row of those marked in ``which``, or -1."""
        return np.concatenate([[-1], np.maximum.accumulate(np.where(which, self.at, -1))[:-1]])

    def after(self, which: np.ndarray, itself: bool = False) -> np.ndarray:
        """The next later row of those marked in ``which``, or -1."""
        found = np.minimum.accumulate(np.where(which, self.at, len(self.at))[::-1])[::-1]
        found = found if itself else np.append(found[1:], len(self.at))
        return np.where(found < len(self.at), found, -1)

    def greatest(self, minutes: int, values: np.ndarray) -> np.ndarray:
        """The largest known value of each frame; NaN without any."""
        first, out = self.first[minutes], np.empty(len(values))
        level = np.frexp(self.at - first + 1)[1] - 1
        for k in range(int(level.max()) + 1):
            at = np.flatnonzero(level == k)
            out[at] = np.fmax(values[first[at]], values[at - (1 << k) + 1])
            values = np.fmax(values[:-1 << k], values[1 << k:]) if len(values) > 1 << k else values
        return out


class Sums:
    """Running count and sum of the known values of a column and, where asked for, of their squares."""

    def __init__(self, frames: Frames, values: np.ndarray, squares: bool = True):
        known = np.abs(values) < UNIT  # neither missing nor beyond any measure
        whole = np.rint(np.where(known, values, 0) * UNIT).astype(np.int64)
        if np.abs(whole.astype(float)).sum() > 2 ** 62:  # more than a long holds
            whole = whole.astype(object)
        sums = [known, whole] + ([whole.astype(object) ** 2] if squares else [])
        self.frames, self.sums = frames, [np.concatenate([[0], np.cumsum(x)]) for x in sums]

    def _within(self, minutes: int, parts: int) -> list[np.ndarray]:
        first = self.frames.first[minutes]
        return [x[1:] - x[first] for x in self.sums[:parts]]

    def mean(self, minutes: int) -> np.ndarray:
        """Mean of the known values in each frame; NaN without any."""
        n, total = self._within(minutes, 2)
        return np.where(n > 0, total.astype(float) / UNIT / np.maximum(n, 1), np.nan)

    def deviation(self, minutes: int) -> np.ndarray:
        """Sample standard deviation of the known values in each frame; NaN for fewer than two."""
        n, total, squares = self._within(minutes, 3)
        spread = (squares * n - total.astype(object) ** 2).astype(float)
        return np.where(n > 1, np.sqrt(spread / np.maximum(n, 1) / np.maximum(n - 1, 1)) / UNIT, np.nan)


#: Figures that ``surroundings`` adds; times are in microseconds.
TIMES = ["_p_any", "_p_alert", "_p_cg", "_p_ic", "_x_alert", "_x_cg3", "_lag_ts"]
COUNTS = [f"count_{m}min" for m in (1, 5, 10, 20, 30)] + [f"{k}_count_{m}min" for m in (5, 10, 20) for k in ("ic", "cg")]
MEASURES = ["mean_dist_1min", "mean_dist_5min", "mean_dist_10min", "min_dist_1min", "min_dist_5min", "min_dist_10min",
            "std_lat_10min", "std_lon_10min", "storm_lat_center", "storm_lon_center", "std_amplitude_10min",
            "mean_azimuth_1min", "mean_azimuth_10min", "std_azimuth_1min", "std_azimuth_10min",
            "mean_amplitude_1min", "mean_amplitude_10min", "max_amplitude_1min", "max_amplitude_10min",
            "_lag_dist", "_lag_az", "_lag_lat_center", "_lag_lon_center"]


def surroundings(rows: pa.Table, wanted: set[str], inner_km: float, cg3_itself: bool) -> pa.Table:
    """The rows of one bucket with TIMES, COUNTS and MEASURES, without the copies from before it.

    Rows are ordered by ``_ts`` and ``lightning_id``. The latest earlier time of a kind, or the next
    later one, comes from ``_c_*`` or ``_n_*`` where the bucket has none. COUNTS and MEASURES that
    are not ``wanted`` stay null.
    """
    rows = rows.take(pc.sort_indices(rows, [("_ts", "ascending"), ("lightning_id", "ascending")], null_placement="at_start"))
    frames = Frames(rows["_ts"].to_numpy())
    dist, lat, lon, azimuth, amplitude = (rows[c].to_numpy().astype(float) for c in ("dist", "lat", "lon", "azimuth", "amplitude"))
    ic, cg = (pc.fill_null(x, False).to_numpy() for x in (rows["icloud"], pc.invert(rows["icloud"])))
    alert, every = pc.is_valid(rows["airport_alert_id"]).to_numpy(), np.ones(len(rows), bool)
    cg3 = cg & (dist <= inner_km)
    last = frames.before(every)
    places = {"_p_any": (last, "_c_any"), "_p_alert": (frames.before(alert), "_c_alert"), "_p_cg": (frames.before(cg), "_c_cg"),
              "_p_ic": (frames.before(ic), "_c_ic"), "_x_alert": (frames.after(alert), "_n_alert"),
              "_x_cg3": (frames.after(cg3, cg3_itself), "_n_cg3"), "_lag_ts": (last, None)}

    columns = {"dist": dist, "lat": lat, "lon": lon, "azimuth": azimuth, "amplitude": amplitude}
    sums = cache(lambda k: Sums(frames, columns[k], squares=k != "dist"))
    back = lambda v: np.where(last >= 0, v[last], np.nan)
    x = {f"count_{m}min": partial(frames.count, m, every) for m in (1, 5, 10, 20, 30)}
    x |= {f"{k}_count_{m}min": partial(frames.count, m, which) for m in (5, 10, 20) for k, which in (("ic", ic), ("cg", cg))}
    x |= {f"mean_{k}_{m}min": lambda k=k, m=m: sums(k).mean(m) for k in ("dist", "azimuth", "amplitude") for m in (1, 5, 10)}
    x |= {f"std_{k}_{m}min": lambda k=k, m=m: np.nan_to_num(sums(k).deviation(m)) for k in ("lat", "lon", "azimuth") for m in (1, 10)}
    x |= {f"min_dist_{m}min": lambda m=m: -frames.greatest(m, -dist) for m in (1, 5, 10)}
    x |= {f"max_amplitude_{m}min": partial(frames.greatest, m, amplitude) for m in (1, 10)}
    x |= {"std_amplitude_10min": lambda: sums("amplitude").deviation(10), "_lag_dist": lambda: back(dist), "_lag_az": lambda: back(azimuth)}
    for k in ("lat", "lon"):
        x |= {f"storm_{k}_center": lambda k=k: sums(k).mean(10), f"_lag_{k}_center": lambda k=k: back(sums(k).mean(10))}

    own = pc.invert(rows["_halo"]).to_numpy()
    spent = {"_bucket", "_halo", *(c for _, c in places.values())}
    kept = rows.select([c for c in rows.column_names if c not in spent]).filter(pa.array(own))
    out = dict(zip(kept.column_names, kept.columns))
    for name in TIMES:
        at, carried = places[name]
        other = rows[carried][0].as_py() if carried else None
        missing = (at < 0) & (other is None)
        out[name] = pa.array(np.where(at < 0, other or 0, frames.times[at])[own], pa.int64(), mask=missing[own])
    for names, kind in ((COUNTS, pa.int64()), (MEASURES, pa.float64())):
        out |= {k: pa.array(x[k]()[own], kind, from_pandas=True) if k in wanted else pa.nulls(int(own.sum()), kind) for k in names}
    return pa.table(out)
