from {{eval_sample_table}}
