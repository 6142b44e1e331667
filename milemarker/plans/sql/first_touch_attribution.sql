-- uses: attribution_models
SELECT * FROM attribution_models WHERE attribution_model = 'first_touch'
