SELECT * EXCLUDE (row_set) FROM ${classifier_inputs} WHERE row_set = 'history' AND cancelled IN (0, 1)
