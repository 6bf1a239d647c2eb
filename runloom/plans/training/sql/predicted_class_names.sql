select
    run_id, epoch, example_no, predicted,
    names[predicted + 1] as class_name,
    case when label >= 0 then names[label + 1] end as label_name
from {{predictions}},
    (
        select
            [
                't_shirt', 'trouser', 'pullover', 'dress', 'coat', 'sandal', 'shirt', 'sneaker', 'bag',
                'ankle_boots'
            ] as names
    )
where len(scores) = 10 and predicted is not null
