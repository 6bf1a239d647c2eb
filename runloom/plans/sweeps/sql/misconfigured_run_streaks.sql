select run_id, sweep_id, streak, place is not distinct from stop_place as stops_sweep
from {{run_streaks}}
where misconfigured
