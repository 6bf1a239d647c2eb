select
    image_id, split, label,
    [[(p / 255)::float for p in pixels[28 * r + 1:28 * r + 28]] for r in range(28)] as features
from images
where len(pixels) = 784 and len([p for p in pixels if p between 0 and 255]) = 784
