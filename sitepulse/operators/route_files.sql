-- Route of each distinct arrived path by its base name and the intake glob.
WITH p AS (SELECT DISTINCT path FROM arrivals),
f AS (SELECT path, string_split(path, '/')[-1] AS filename FROM p)
SELECT path, filename,
       CASE WHEN starts_with(filename, '.') THEN 'hidden'
            WHEN filename GLOB 'GP80*_MD_*-10s-*' THEN 'accepted'
            ELSE 'rejected' END AS route
FROM f
