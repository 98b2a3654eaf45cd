-- Detractor topic counts as (topic, count) rows.
UNPIVOT dash_negative_topics ON COLUMNS(*) INTO NAME topic VALUE count
