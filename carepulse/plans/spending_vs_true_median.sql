SELECT facility_id, mspb_score,
       (SELECT median(mspb_score) FROM master) AS national_median,
       mspb_score > (SELECT median(mspb_score) FROM master) AS above_true_median,
       above_national_median,
       (mspb_score > (SELECT median(mspb_score) FROM master)) IS DISTINCT FROM above_national_median AS disagree
FROM master
WHERE mspb_score IS NOT NULL
