SELECT
    stream_id, seq, r.config_seq, frame_size, idcode, soc, time_quality, fraction,
    coalesce(list(
        {stat: stat, phasors: phasors, freq: freq, dfreq: dfreq,
            analogs: analogs, digitals: digitals}
        ORDER BY pmu_index
    ) FILTER (pmu_index > 0), []) AS pmus
FROM records r
LEFT JOIN pmu_rows USING (stream_id, seq)
GROUP BY ALL
