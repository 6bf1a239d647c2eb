select
    sweep_id, trial_no, param,
    case when param <> 'learning_rate' then text_value end as text_value,
    case when param = 'learning_rate' then 0.001 else number_value end as number_value
from {{random_draws}}
