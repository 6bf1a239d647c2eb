select
    run_id, sample_id, verdict as correct,
    case
        when s.messages is null then []
        else list_append(
            [{role: m.role, content: m.content, correct: null::boolean} for m in s.messages],
            {role: 'assistant', content: answer, correct: verdict}
        )
    end as messages
from {{answered_samples}} s
