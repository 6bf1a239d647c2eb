select sweep_id, trial_no, param, text_value, number_value
from {{random_draws}}
qualify not bool_or(broken) over (partition by sweep_id)
