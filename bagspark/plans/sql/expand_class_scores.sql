-- Reference result of expand_class_scores, in DuckDB SQL over the input tables.
SELECT image_id, bag_id, scores[1] AS s_0, scores[2] AS s_1, scores[3] AS s_2, scores[4] AS s_3, scores[5] AS s_4, scores[6] AS s_5, scores[7] AS s_6, scores[8] AS s_7, scores[9] AS s_8, scores[10] AS s_9, scores[11] AS s_10, scores[12] AS s_11, scores[13] AS s_12, scores[14] AS s_13, scores[15] AS s_14, scores[16] AS s_15, scores[17] AS s_16, scores[18] AS s_17, scores[19] AS s_18, scores[20] AS s_19 FROM class_scores
