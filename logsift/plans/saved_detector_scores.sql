-- Every line scored by the saved detector with the greatest folder name.
WITH {{saved_scores}}
SELECT line_id, folder, score, prediction FROM scored WHERE folder = (SELECT max(folder) FROM saved_detectors)
