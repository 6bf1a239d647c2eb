from {{stream_metric_history}}
