select
    sweep_id,
    stop_place is not null as stopped,
    case when stopped then run_id end as stopped_by,
    place as n_runs, streak::int as streak
from {{run_streaks}}
qualify place = coalesce(stop_place, max(place) over (partition by sweep_id))
