SELECT studyinstanceuid, studyid FROM studies
